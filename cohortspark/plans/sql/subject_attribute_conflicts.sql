WITH p AS (
  SELECT subject, CASE WHEN regexp_matches(nullif(age, ''), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nullif(age, ''), '[\s_]', '', 'g') AS BIGINT) END AS age, nullif(sex, '') AS sex, nullif(response, '') AS response,
         coalesce(project, '') AS project, coalesce(condition, '') AS condition, coalesce(treatment, '') AS treatment
  FROM cell_count_feed WHERE subject IS NOT NULL AND subject <> ''
),
g AS (
  SELECT subject, count(*) AS lines, count(DISTINCT age) AS n_age, count(DISTINCT sex) AS n_sex,
         count(DISTINCT response) AS n_response, count(DISTINCT project) AS n_project,
         count(DISTINCT condition) AS n_condition, count(DISTINCT treatment) AS n_treatment
  FROM p GROUP BY subject
)
SELECT * FROM g WHERE n_age > 1 OR n_sex > 1 OR n_response > 1 OR n_project > 1 OR n_condition > 1 OR n_treatment > 1
