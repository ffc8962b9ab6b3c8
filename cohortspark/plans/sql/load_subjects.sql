WITH lines AS (
  SELECT DISTINCT coalesce(subject, '') AS subject, coalesce(project, '') AS project,
         coalesce(condition, '') AS condition, coalesce(treatment, '') AS treatment,
         age, nullif(sex, '') AS sex, nullif(response, '') AS response,
         (received_at, feed_file, line_no) AS ord
  FROM cell_count_feed
  WHERE coalesce(age, '') = '' OR (CASE WHEN regexp_matches(age, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(age, '[\s_]', '', 'g') AS BIGINT) END) IS NOT NULL
),
defining AS (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY ord) AS k FROM lines
),
cond AS (
  SELECT coalesce(condition, '') AS name, row_number() OVER (ORDER BY min((received_at, feed_file, line_no))) AS id
  FROM cell_count_feed GROUP BY 1
),
treat AS (
  SELECT coalesce(treatment, '') AS name, row_number() OVER (ORDER BY min((received_at, feed_file, line_no))) AS id
  FROM cell_count_feed GROUP BY 1
)
SELECT d.subject AS subject_id, d.project AS project_id, CAST(c.id AS BIGINT) AS condition_id, CAST(t.id AS BIGINT) AS treatment_id,
       CASE WHEN regexp_matches(nullif(d.age, ''), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nullif(d.age, ''), '[\s_]', '', 'g') AS BIGINT) END AS age, d.sex, d.response
FROM defining d JOIN cond c ON c.name = d.condition JOIN treat t ON t.name = d.treatment
WHERE d.k = 1
  AND ((CASE WHEN regexp_matches(nullif(d.age, ''), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nullif(d.age, ''), '[\s_]', '', 'g') AS BIGINT) END) IS NULL OR ((CASE WHEN regexp_matches(nullif(d.age, ''), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nullif(d.age, ''), '[\s_]', '', 'g') AS BIGINT) END) > 0 AND (CASE WHEN regexp_matches(nullif(d.age, ''), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nullif(d.age, ''), '[\s_]', '', 'g') AS BIGINT) END) < 150))
  AND (d.sex IS NULL OR d.sex IN ('M', 'F', 'O'))
  AND (d.response IS NULL OR d.response IN ('yes', 'no'))
