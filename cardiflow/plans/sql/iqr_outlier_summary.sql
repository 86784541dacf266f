WITH observed AS (SELECT 0 AS cohort, * FROM {exam_values} WHERE continuous)
SELECT feature, q1, q3, q3 - q1 AS iqr, lower_bound, upper_bound,
    count(*) FILTER (outlying) AS outlier_count,
    round_even(10000 * outlier_count / count(*), 0) / 100 AS outlier_ratio_pct
FROM {fenced}
GROUP BY feature, q1, q3, lower_bound, upper_bound
