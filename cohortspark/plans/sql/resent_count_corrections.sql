WITH sent AS (
  SELECT sample, received_at, feed_file, line_no,
    CASE WHEN regexp_matches(b_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(b_cell, '[\s_]', '', 'g') AS BIGINT) END AS b_cell,
    CASE WHEN regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd8_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd8_t_cell,
    CASE WHEN regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd4_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd4_t_cell,
    CASE WHEN regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nk_cell, '[\s_]', '', 'g') AS BIGINT) END AS nk_cell,
    CASE WHEN regexp_matches(monocyte, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(monocyte, '[\s_]', '', 'g') AS BIGINT) END AS monocyte
  FROM cell_count_feed
),
last AS (
  SELECT * FROM sent WHERE b_cell IS NOT NULL AND cd8_t_cell IS NOT NULL AND cd4_t_cell IS NOT NULL AND nk_cell IS NOT NULL AND monocyte IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sample ORDER BY received_at DESC, feed_file DESC, line_no DESC) = 1
)
SELECT c.sample_id, 'b_cell' AS population, c.b_cell AS stored_count, l.b_cell AS sent_count, l.feed_file, l.line_no, l.received_at
FROM cell_counts c JOIN last l ON l.sample = c.sample_id WHERE c.b_cell IS DISTINCT FROM l.b_cell
UNION
SELECT c.sample_id, 'cd8_t_cell' AS population, c.cd8_t_cell AS stored_count, l.cd8_t_cell AS sent_count, l.feed_file, l.line_no, l.received_at
FROM cell_counts c JOIN last l ON l.sample = c.sample_id WHERE c.cd8_t_cell IS DISTINCT FROM l.cd8_t_cell
UNION
SELECT c.sample_id, 'cd4_t_cell' AS population, c.cd4_t_cell AS stored_count, l.cd4_t_cell AS sent_count, l.feed_file, l.line_no, l.received_at
FROM cell_counts c JOIN last l ON l.sample = c.sample_id WHERE c.cd4_t_cell IS DISTINCT FROM l.cd4_t_cell
UNION
SELECT c.sample_id, 'nk_cell' AS population, c.nk_cell AS stored_count, l.nk_cell AS sent_count, l.feed_file, l.line_no, l.received_at
FROM cell_counts c JOIN last l ON l.sample = c.sample_id WHERE c.nk_cell IS DISTINCT FROM l.nk_cell
UNION
SELECT c.sample_id, 'monocyte' AS population, c.monocyte AS stored_count, l.monocyte AS sent_count, l.feed_file, l.line_no, l.received_at
FROM cell_counts c JOIN last l ON l.sample = c.sample_id WHERE c.monocyte IS DISTINCT FROM l.monocyte
