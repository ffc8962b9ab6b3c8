SELECT count(DISTINCT subject_id) AS subjects,
       count(DISTINCT subject_id) FILTER (response = 'yes') AS responders,
       count(DISTINCT subject_id) FILTER (response = 'no') AS non_responders,
       count(DISTINCT sample_id) AS samples,
       count(DISTINCT project_id) AS projects
FROM subjects
JOIN conditions USING (condition_id)
JOIN treatments USING (treatment_id)
JOIN samples USING (subject_id)
JOIN cell_counts USING (sample_id)
WHERE condition_name = 'melanoma' AND treatment_name = 'miraclib'
  AND sample_type = 'PBMC' AND response IN ('yes', 'no')
