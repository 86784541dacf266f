WITH incoming AS (
    SELECT requested_at::DATE AS cohort, feature, value, true AS is_current
    FROM {request_values}
    WHERE continuous
), samples AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT cohort, feature, value, false
    FROM {exam_values}, (SELECT DISTINCT cohort FROM incoming)
    WHERE continuous
)
SELECT cohort AS request_day, feature,
    n_reference, n_current, stat, round(p, 4) AS p_value, p < 0.05 AS drift
FROM {ks_tests}
