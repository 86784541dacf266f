WITH samples AS (
    SELECT source AS cohort, feature, value, false AS is_current FROM {exam_values} WHERE continuous
    UNION ALL SELECT source, feature, value, true FROM {request_values} WHERE continuous
)
SELECT cohort AS source, feature,
    n_reference, n_current, stat, round(p, 4) AS p_value, p < 0.05 AS drift
FROM {ks_tests}
