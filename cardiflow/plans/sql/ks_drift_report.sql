WITH samples AS (
    SELECT 0 AS cohort, feature, value, false AS is_current FROM {exam_values} WHERE continuous
    UNION ALL SELECT 0, feature, value, true FROM {request_values} WHERE continuous
)
SELECT feature, n_reference, n_current, round_even(round(stat * 10000, 8), 0) / 10000 AS stat,
    round(p, 4) AS p_value, p < 0.05 AS drift
FROM {ks_tests}
