SELECT 'subjects' AS child_table, subject_id AS child_key, 'project_id' AS fk_column, project_id AS fk_value
FROM subjects WHERE project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL) OR project_id IS NULL
UNION ALL
SELECT 'subjects', subject_id, 'condition_id', CAST(condition_id AS VARCHAR)
FROM subjects WHERE condition_id NOT IN (SELECT condition_id FROM conditions WHERE condition_id IS NOT NULL) OR condition_id IS NULL
UNION ALL
SELECT 'subjects', subject_id, 'treatment_id', CAST(treatment_id AS VARCHAR)
FROM subjects WHERE treatment_id NOT IN (SELECT treatment_id FROM treatments WHERE treatment_id IS NOT NULL) OR treatment_id IS NULL
UNION ALL
SELECT 'samples', sample_id, 'subject_id', subject_id
FROM samples WHERE subject_id NOT IN (SELECT subject_id FROM subjects WHERE subject_id IS NOT NULL) OR subject_id IS NULL
UNION ALL
SELECT 'cell_counts', sample_id, 'sample_id', sample_id
FROM cell_counts WHERE sample_id NOT IN (SELECT sample_id FROM samples WHERE sample_id IS NOT NULL) OR sample_id IS NULL
