WITH wide AS (
  SELECT s.sample_id AS sample, cc.*, cc.b_cell + cc.cd8_t_cell + cc.cd4_t_cell + cc.nk_cell + cc.monocyte AS total_count
  FROM samples s JOIN cell_counts cc ON s.sample_id = cc.sample_id
),
freq AS (
  SELECT sample, total_count, 'b_cell' AS population, b_cell AS count, 1 AS pos FROM wide
  UNION ALL SELECT sample, total_count, 'cd8_t_cell', cd8_t_cell, 2 FROM wide
  UNION ALL SELECT sample, total_count, 'cd4_t_cell', cd4_t_cell, 3 FROM wide
  UNION ALL SELECT sample, total_count, 'nk_cell', nk_cell, 4 FROM wide
  UNION ALL SELECT sample, total_count, 'monocyte', monocyte, 5 FROM wide
),
freqp AS (
  SELECT sample, total_count, population, count, pos,
         round_even(count::DOUBLE / NULLIF(total_count, 0) * 100, 4) AS percentage
  FROM freq
),
o AS (SELECT *, row_number() OVER (ORDER BY percentage DESC NULLS LAST, sample) AS position FROM freqp WHERE population = 'cd4_t_cell')
SELECT position, sample, total_count, population, count, percentage FROM o WHERE position BETWEEN 31 AND 45
