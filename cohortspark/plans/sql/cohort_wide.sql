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
)
SELECT * FROM cohort
