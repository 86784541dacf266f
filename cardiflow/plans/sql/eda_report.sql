WITH observed AS (SELECT 0 AS cohort, * FROM {exam_values})
SELECT feature, count(*) AS n_records, count(*) - count(value) AS missing_count,
    min(value) AS observed_min, max(value) AS observed_max,
    count(*) FILTER (value < low OR value > high) > 0 AS out_of_range,
    avg(value) FILTER (continuous) AS mean,
    median(value) FILTER (continuous) AS median,
    CASE WHEN continuous THEN count(*) FILTER (outlying) END AS outlier_count,
    nullif(corr(value, label) FILTER (continuous), 'NaN') AS label_correlation
FROM {fenced}
GROUP BY feature, continuous
