WITH w AS (
  SELECT sub.project_id, s.sample_id, cc.*, cc.b_cell + cc.cd8_t_cell + cc.cd4_t_cell + cc.nk_cell + cc.monocyte AS total
  FROM samples s JOIN cell_counts cc ON s.sample_id = cc.sample_id JOIN subjects sub ON s.subject_id = sub.subject_id
),
l AS (
  SELECT project_id, 'b_cell' AS population, b_cell::DOUBLE / total * 100 AS pct FROM w WHERE total <> 0
  UNION ALL SELECT project_id, 'cd8_t_cell', cd8_t_cell::DOUBLE / total * 100 FROM w WHERE total <> 0
  UNION ALL SELECT project_id, 'cd4_t_cell', cd4_t_cell::DOUBLE / total * 100 FROM w WHERE total <> 0
  UNION ALL SELECT project_id, 'nk_cell', nk_cell::DOUBLE / total * 100 FROM w WHERE total <> 0
  UNION ALL SELECT project_id, 'monocyte', monocyte::DOUBLE / total * 100 FROM w WHERE total <> 0
)
SELECT project_id, population, count(*) AS samples, avg(pct) AS mean_pct, median(pct) AS median_pct FROM l GROUP BY 1, 2
