WITH p AS (
  SELECT feed_file, line_no, age, nullif(sex, '') AS sex, nullif(response, '') AS response, sample_type,
    CASE WHEN regexp_matches(age, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(age, '[\s_]', '', 'g') AS BIGINT) END AS age_i, CASE WHEN regexp_matches(time_from_treatment_start, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(time_from_treatment_start, '[\s_]', '', 'g') AS BIGINT) END AS time_i,
    (CASE WHEN regexp_matches(b_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(b_cell, '[\s_]', '', 'g') AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd8_t_cell, '[\s_]', '', 'g') AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd4_t_cell, '[\s_]', '', 'g') AS BIGINT) END) IS NULL
      OR (CASE WHEN regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nk_cell, '[\s_]', '', 'g') AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(monocyte, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(monocyte, '[\s_]', '', 'g') AS BIGINT) END) IS NULL AS count_bad
  FROM cell_count_feed
),
f AS (
  SELECT feed_file, line_no, list_filter([
    CASE WHEN coalesce(age, '') <> '' AND age_i IS NULL THEN 'age_type' END,
    CASE WHEN age_i IS NOT NULL AND NOT (age_i > 0 AND age_i < 150) THEN 'age_range' END,
    CASE WHEN sex IS NOT NULL AND sex NOT IN ('M', 'F', 'O') THEN 'sex' END,
    CASE WHEN response IS NOT NULL AND response NOT IN ('yes', 'no') THEN 'response' END,
    CASE WHEN sample_type IS NULL OR sample_type NOT IN ('PBMC', 'WB') THEN 'sample_type' END,
    CASE WHEN time_i IS NULL THEN 'time_type' END,
    CASE WHEN time_i < 0 THEN 'time_range' END,
    CASE WHEN count_bad THEN 'count_type' END], lambda x: x IS NOT NULL) AS failed
  FROM p
)
SELECT feed_file, line_no, failed FROM f WHERE len(failed) > 0
