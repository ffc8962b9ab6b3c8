WITH visits AS (SELECT DISTINCT subject_id, time_from_treatment_start AS visit_day FROM samples)
SELECT v.subject_id, v.visit_day, max(e.visit_day) AS previous_day, v.visit_day - max(e.visit_day) AS gap_days
FROM visits v LEFT JOIN visits e ON e.subject_id = v.subject_id AND e.visit_day < v.visit_day
GROUP BY v.subject_id, v.visit_day
