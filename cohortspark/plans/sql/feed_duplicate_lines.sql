SELECT feed_file, line_no, count(*) AS copies
FROM cell_count_feed
GROUP BY feed_file, line_no, received_at, project, condition, treatment, subject, age, sex, response, sample, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
HAVING count(*) >= 2
