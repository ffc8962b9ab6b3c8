WITH firsts AS (
  SELECT coalesce(condition, '') AS condition_name, min((received_at, feed_file, line_no)) AS first_line
  FROM cell_count_feed GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS condition_id, condition_name FROM firsts
