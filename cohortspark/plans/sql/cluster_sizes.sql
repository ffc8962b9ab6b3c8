WITH roster AS (
  SELECT sub.subject_id, sub.response, s.sample_id, s.time_from_treatment_start AS time
  FROM samples s
  JOIN subjects sub ON s.subject_id = sub.subject_id
  WHERE sub.condition_id IN (SELECT condition_id FROM conditions WHERE condition_name = 'melanoma')
    AND sub.treatment_id IN (SELECT treatment_id FROM treatments WHERE treatment_name = 'miraclib')
    AND s.sample_type = 'PBMC'
    AND sub.response IN ('yes', 'no')
),
per AS (SELECT subject_id, count(DISTINCT time) AS n_time_points FROM roster GROUP BY subject_id)
SELECT n_time_points, count(*) AS subject_count FROM per GROUP BY n_time_points
