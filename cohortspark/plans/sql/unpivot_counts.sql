WITH w AS (
  SELECT s.sample_id AS sample, s.subject_id, s.time_from_treatment_start AS time, cc.*
  FROM samples s JOIN cell_counts cc ON s.sample_id = cc.sample_id
)
SELECT sample, subject_id, time, 'b_cell' AS population, b_cell AS count FROM w
UNION ALL SELECT sample, subject_id, time, 'cd8_t_cell', cd8_t_cell FROM w
UNION ALL SELECT sample, subject_id, time, 'cd4_t_cell', cd4_t_cell FROM w
UNION ALL SELECT sample, subject_id, time, 'nk_cell', nk_cell FROM w
UNION ALL SELECT sample, subject_id, time, 'monocyte', monocyte FROM w
