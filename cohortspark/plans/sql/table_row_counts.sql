SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL
SELECT 'conditions' AS table_name, count(*) AS row_count FROM conditions
UNION ALL
SELECT 'treatments' AS table_name, count(*) AS row_count FROM treatments
UNION ALL
SELECT 'subjects' AS table_name, count(*) AS row_count FROM subjects
UNION ALL
SELECT 'samples' AS table_name, count(*) AS row_count FROM samples
UNION ALL
SELECT 'cell_counts' AS table_name, count(*) AS row_count FROM cell_counts
UNION ALL
SELECT 'cell_count_feed' AS table_name, count(*) AS row_count FROM cell_count_feed
