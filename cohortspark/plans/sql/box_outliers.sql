WITH cohort AS (
  SELECT sample_id AS sample, subject_id, response, sex, age, project_id, time_from_treatment_start AS time,
         b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
  FROM subjects
  JOIN conditions USING (condition_id)
  JOIN treatments USING (treatment_id)
  JOIN samples USING (subject_id)
  JOIN cell_counts USING (sample_id)
  WHERE condition_name = 'melanoma' AND treatment_name = 'miraclib'
    AND sample_type = 'PBMC' AND response IN ('yes', 'no')
),
wide AS (
  SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total FROM cohort
),
long AS (
  SELECT sample, subject_id, response, sex, age, project_id, time, 'b_cell' AS population, b_cell::DOUBLE / NULLIF(total, 0) * 100 AS percentage FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'cd8_t_cell', cd8_t_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'cd4_t_cell', cd4_t_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'nk_cell', nk_cell::DOUBLE / NULLIF(total, 0) * 100 FROM wide
  UNION ALL SELECT sample, subject_id, response, sex, age, project_id, time, 'monocyte', monocyte::DOUBLE / NULLIF(total, 0) * 100 FROM wide
),
vals AS (SELECT population, response, percentage AS x FROM long WHERE percentage IS NOT NULL ),
ranked AS (
  SELECT population, response, x,
         row_number() OVER (PARTITION BY population, response ORDER BY x) AS rk,
         count(*) OVER (PARTITION BY population, response) AS n
  FROM vals
),
pos AS (
  SELECT DISTINCT population, response, n,
         least(greatest(n * 0.25 + 0.5, 1), n) AS h1,
         least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
         least(greatest(n * 0.75 + 0.5, 1), n) AS h3
  FROM ranked
),
q AS (
  SELECT p.population, p.response, p.n,
    max(CASE WHEN r.rk = floor(p.h1) THEN r.x END) + (p.h1 - floor(p.h1)) * (max(CASE WHEN r.rk = ceil(p.h1) THEN r.x END) - max(CASE WHEN r.rk = floor(p.h1) THEN r.x END)) AS q1,
    max(CASE WHEN r.rk = floor(p.h2) THEN r.x END) + (p.h2 - floor(p.h2)) * (max(CASE WHEN r.rk = ceil(p.h2) THEN r.x END) - max(CASE WHEN r.rk = floor(p.h2) THEN r.x END)) AS median,
    max(CASE WHEN r.rk = floor(p.h3) THEN r.x END) + (p.h3 - floor(p.h3)) * (max(CASE WHEN r.rk = ceil(p.h3) THEN r.x END) - max(CASE WHEN r.rk = floor(p.h3) THEN r.x END)) AS q3
  FROM pos p JOIN ranked r ON p.population = r.population AND p.response = r.response
  GROUP BY p.population, p.response, p.n, p.h1, p.h2, p.h3
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)

SELECT l.sample, l.population, l.response, l.time, l.percentage,
       CASE WHEN l.percentage < f.lo THEN 'low' ELSE 'high' END AS side
FROM long l JOIN f ON l.population = f.population AND l.response = f.response
WHERE l.percentage < f.lo OR l.percentage > f.hi
