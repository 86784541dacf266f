WITH observed AS (SELECT 0 AS cohort, * FROM {exam_values} WHERE continuous)
SELECT record_id, feature, source, value AS observed, if(value < q1, 'low', 'high') AS side
FROM {fenced}
WHERE outlying
