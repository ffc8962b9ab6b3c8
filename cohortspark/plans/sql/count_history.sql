WITH lines AS (
  SELECT sample AS sample_id, 1 AS sent, received_at AS valid_from, feed_file, line_no,
    CASE WHEN regexp_matches(b_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(b_cell, '[\s_]', '', 'g') AS BIGINT) END AS b_cell,
    CASE WHEN regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd8_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd8_t_cell,
    CASE WHEN regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(cd4_t_cell, '[\s_]', '', 'g') AS BIGINT) END AS cd4_t_cell,
    CASE WHEN regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(nk_cell, '[\s_]', '', 'g') AS BIGINT) END AS nk_cell,
    CASE WHEN regexp_matches(monocyte, '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') THEN TRY_CAST(regexp_replace(monocyte, '[\s_]', '', 'g') AS BIGINT) END AS monocyte
  FROM cell_count_feed WHERE sample <> ''
),
states AS (
  SELECT * FROM lines WHERE b_cell IS NOT NULL AND cd8_t_cell IS NOT NULL AND cd4_t_cell IS NOT NULL AND nk_cell IS NOT NULL AND monocyte IS NOT NULL
  UNION ALL SELECT sample_id, 0, NULL, NULL, NULL, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts WHERE sample_id IS NOT NULL
),
versions AS (
  SELECT * FROM states
  QUALIFY row(b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte) IS DISTINCT FROM lag(row(b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) OVER (PARTITION BY sample_id ORDER BY sent, valid_from, feed_file, line_no, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)
)
SELECT sample_id, row_number() OVER one AS version, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, valid_from, lead(valid_from) OVER one AS valid_to, feed_file, line_no
FROM versions WINDOW one AS (PARTITION BY sample_id ORDER BY sent, valid_from, feed_file, line_no, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)
