WITH firsts AS (
  SELECT coalesce(treatment, '') AS treatment_name, min((received_at, feed_file, line_no)) AS first_line
  FROM cell_count_feed GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS treatment_id, treatment_name FROM firsts
