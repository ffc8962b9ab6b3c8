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
wide AS (SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count FROM cohort)
SELECT sample, subject_id, response, sex, age, project_id, time, total_count,
       b_cell::DOUBLE / NULLIF(total_count, 0) * 100 AS b_cell_pct,
       cd8_t_cell::DOUBLE / NULLIF(total_count, 0) * 100 AS cd8_t_cell_pct,
       cd4_t_cell::DOUBLE / NULLIF(total_count, 0) * 100 AS cd4_t_cell_pct,
       nk_cell::DOUBLE / NULLIF(total_count, 0) * 100 AS nk_cell_pct,
       monocyte::DOUBLE / NULLIF(total_count, 0) * 100 AS monocyte_pct
FROM wide
