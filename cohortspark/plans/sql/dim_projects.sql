SELECT DISTINCT coalesce(project, '') AS project_id FROM cell_count_feed
