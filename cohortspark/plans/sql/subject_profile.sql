SELECT sub.subject_id, sub.project_id, c.condition_name, t.treatment_name, sub.age, sub.sex, sub.response
FROM subjects sub
LEFT JOIN conditions c ON sub.condition_id = c.condition_id
LEFT JOIN treatments t ON sub.treatment_id = t.treatment_id
