WITH baseline AS (
  SELECT sub.subject_id, sub.project_id, sub.response, sub.sex, s.sample_id
  FROM samples s
  JOIN subjects sub ON s.subject_id = sub.subject_id
  WHERE sub.condition_id IN (SELECT condition_id FROM conditions WHERE condition_name = 'melanoma')
    AND sub.treatment_id IN (SELECT treatment_id FROM treatments WHERE treatment_name = 'miraclib')
    AND s.sample_type = 'PBMC'
    AND s.time_from_treatment_start = 0
)
SELECT project_id, count(sample_id) AS sample_count FROM baseline WHERE project_id IS NOT NULL GROUP BY project_id
