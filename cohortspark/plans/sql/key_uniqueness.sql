SELECT 'projects' AS table_name, 'project_id' AS key_column, count(*) AS row_count, count(DISTINCT project_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT project_id FROM projects WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(project_id) AS null_keys FROM projects
UNION ALL
SELECT 'conditions' AS table_name, 'condition_id' AS key_column, count(*) AS row_count, count(DISTINCT condition_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT condition_id FROM conditions WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(condition_id) AS null_keys FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'condition_name' AS key_column, count(*) AS row_count, count(DISTINCT condition_name) AS distinct_keys,
  (SELECT count(*) FROM (SELECT condition_name FROM conditions WHERE condition_name IS NOT NULL GROUP BY condition_name HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(condition_name) AS null_keys FROM conditions
UNION ALL
SELECT 'treatments' AS table_name, 'treatment_id' AS key_column, count(*) AS row_count, count(DISTINCT treatment_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT treatment_id FROM treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(treatment_id) AS null_keys FROM treatments
UNION ALL
SELECT 'treatments' AS table_name, 'treatment_name' AS key_column, count(*) AS row_count, count(DISTINCT treatment_name) AS distinct_keys,
  (SELECT count(*) FROM (SELECT treatment_name FROM treatments WHERE treatment_name IS NOT NULL GROUP BY treatment_name HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(treatment_name) AS null_keys FROM treatments
UNION ALL
SELECT 'subjects' AS table_name, 'subject_id' AS key_column, count(*) AS row_count, count(DISTINCT subject_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT subject_id FROM subjects WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(subject_id) AS null_keys FROM subjects
UNION ALL
SELECT 'samples' AS table_name, 'sample_id' AS key_column, count(*) AS row_count, count(DISTINCT sample_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT sample_id FROM samples WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(sample_id) AS null_keys FROM samples
UNION ALL
SELECT 'cell_counts' AS table_name, 'sample_id' AS key_column, count(*) AS row_count, count(DISTINCT sample_id) AS distinct_keys,
  (SELECT count(*) FROM (SELECT sample_id FROM cell_counts WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(sample_id) AS null_keys FROM cell_counts
UNION ALL
SELECT 'cell_count_feed' AS table_name, 'sample' AS key_column, count(*) AS row_count, count(DISTINCT sample) AS distinct_keys,
  (SELECT count(*) FROM (SELECT sample FROM cell_count_feed WHERE sample IS NOT NULL GROUP BY sample HAVING count(*) > 1)) AS repeated_keys,
  count(*) - count(sample) AS null_keys FROM cell_count_feed
