WITH d AS (SELECT DISTINCT * FROM cell_count_feed WHERE sample IS NOT NULL AND sample <> '')
SELECT sample, count(*) AS lines, count(DISTINCT coalesce(subject, '')) AS subjects,
       count(DISTINCT (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) AS count_sets,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d GROUP BY sample HAVING count(*) >= 2
