WITH responders AS (
  SELECT subject_id
  FROM (FROM subjects WHERE (sex, response) = ('M', 'yes'))
  SEMI JOIN (FROM conditions WHERE condition_name = 'melanoma') USING (condition_id)
  SEMI JOIN (FROM treatments WHERE treatment_name = 'miraclib') USING (treatment_id)
),
first_draws AS (
  SELECT sample_id
  FROM (FROM samples WHERE (sample_type, time_from_treatment_start) = ('PBMC', 0))
  SEMI JOIN responders USING (subject_id)
)
SELECT round(avg(b_cell), 2) AS avg_b_cell FROM cell_counts SEMI JOIN first_draws USING (sample_id)
