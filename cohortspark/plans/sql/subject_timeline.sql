SELECT subject_id, sample_id, time_from_treatment_start AS time, sample_type,
       row_number() OVER (PARTITION BY subject_id ORDER BY time_from_treatment_start, sample_id) AS visit_index
FROM samples
