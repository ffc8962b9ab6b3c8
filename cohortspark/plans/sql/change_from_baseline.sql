WITH cohort AS (
  SELECT sample_id AS sample, subject_id, response, sex, age, project_id, time_from_treatment_start AS time,
         b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
  FROM subjects
  JOIN conditions USING (condition_id)
  JOIN treatments USING (treatment_id)
  JOIN samples USING (subject_id)
  JOIN cell_counts USING (sample_id)
  WHERE condition_name = 'melanoma' AND treatment_name = 'miraclib'
    AND sample_type = 'PBMC' AND response IN ('yes', 'no')
),
wide AS (
  SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total FROM cohort
),
long AS (
  SELECT sample, subject_id, response, sex, age, project_id, time, 'b_cell' AS population, b_cell::DOUBLE / NULLIF(total, 0) * 100 AS percentage FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'cd8_t_cell', cd8_t_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'cd4_t_cell', cd4_t_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'nk_cell', nk_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'monocyte', monocyte::DOUBLE / NULLIF(total, 0) * 100 FROM wide
),
visit AS (
  SELECT subject_id, response, population, time, avg(percentage) AS value
  FROM long WHERE percentage IS NOT NULL GROUP BY ALL
)
SELECT v.subject_id, v.response, v.population, v.time, b.value AS baseline, v.value, v.value - b.value AS change
FROM visit v LEFT JOIN visit b ON b.subject_id = v.subject_id AND b.population = v.population AND b.time = 0
WHERE v.time > 0
