WITH roster AS (
  SELECT sub.subject_id, sub.response, s.sample_id, s.time_from_treatment_start AS time
  FROM samples s
  JOIN subjects sub ON s.subject_id = sub.subject_id
  WHERE sub.condition_id IN (SELECT condition_id FROM conditions WHERE condition_name = 'melanoma')
    AND sub.treatment_id IN (SELECT treatment_id FROM treatments WHERE treatment_name = 'miraclib')
    AND s.sample_type = 'PBMC'
    AND sub.response IN ('yes', 'no')
)
SELECT (SELECT count(DISTINCT subject_id) FROM subjects) AS subjects_total,
       (SELECT count(*) FROM samples) AS samples_total,
       count(DISTINCT subject_id) AS cohort_subjects, count(*) AS cohort_samples,
       count(DISTINCT CASE WHEN response = 'yes' THEN subject_id END) AS responders,
       count(DISTINCT CASE WHEN response = 'no' THEN subject_id END) AS non_responders
FROM roster
