WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(age, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(age, '[\s_]', '', 'g') AS BIGINT) END AS age_i,
    CASE WHEN regexp_matches(time_from_treatment_start, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(time_from_treatment_start, '[\s_]', '', 'g') AS BIGINT) END AS time_i,
    CASE WHEN regexp_matches(b_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(b_cell, '[\s_]', '', 'g') AS BIGINT) END AS b_i, CASE WHEN regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd8_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd8_i, CASE WHEN regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd4_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd4_i, CASE WHEN regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nk_cell, '[\s_]', '', 'g') AS BIGINT) END AS nk_i, CASE WHEN regexp_matches(monocyte, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(monocyte, '[\s_]', '', 'g') AS BIGINT) END AS mono_i
  FROM cell_count_feed
)
SELECT feed_file, line_no, received_at,
  coalesce(project, '') AS project, coalesce(condition, '') AS condition, coalesce(treatment, '') AS treatment,
  coalesce(subject, '') AS subject,
  age_i AS age, nullif(sex, '') AS sex, nullif(response, '') AS response,
  coalesce(sample, '') AS sample, coalesce(sample_type, '') AS sample_type,
  time_i AS time_from_treatment_start, b_i AS b_cell, cd8_i AS cd8_t_cell, cd4_i AS cd4_t_cell, nk_i AS nk_cell, mono_i AS monocyte,
  list_filter([
    CASE WHEN coalesce(age, '') <> '' AND age_i IS NULL THEN 'age' END,
    CASE WHEN time_i IS NULL THEN 'time_from_treatment_start' END,
    CASE WHEN b_i IS NULL THEN 'b_cell' END,
    CASE WHEN cd8_i IS NULL THEN 'cd8_t_cell' END,
    CASE WHEN cd4_i IS NULL THEN 'cd4_t_cell' END,
    CASE WHEN nk_i IS NULL THEN 'nk_cell' END,
    CASE WHEN mono_i IS NULL THEN 'monocyte' END], lambda x: x IS NOT NULL) AS bad_fields
FROM p
