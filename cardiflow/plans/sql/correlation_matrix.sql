WITH measured AS (
    SELECT record_id, feature, value FROM {exam_values} WHERE continuous
    UNION ALL SELECT record_id, 'label', label FROM {distinct_exams}
)
SELECT a.feature AS variable_a, b.feature AS variable_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM measured a JOIN measured b USING (record_id)
GROUP BY ALL
