WITH per AS (
  SELECT s.subject_id, count(*) AS n, count(cc.sample_id) AS nc
  FROM samples s LEFT JOIN (SELECT DISTINCT sample_id FROM cell_counts) cc ON s.sample_id = cc.sample_id
  GROUP BY s.subject_id
)
SELECT c.condition_name, t.treatment_name, sub.sex, sub.response, count(*) AS subjects,
       coalesce(sum(per.n), 0) AS samples, coalesce(sum(per.nc), 0) AS samples_with_counts
FROM subjects sub
LEFT JOIN conditions c ON sub.condition_id = c.condition_id
LEFT JOIN treatments t ON sub.treatment_id = t.treatment_id
LEFT JOIN per ON per.subject_id = sub.subject_id
GROUP BY 1, 2, 3, 4
