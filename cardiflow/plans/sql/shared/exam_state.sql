-- Preprocessing fitted to all distinct exams.
WITH training AS (SELECT 0 AS fold, * FROM {exam_values})
SELECT * EXCLUDE (continuous) FROM {learned}
