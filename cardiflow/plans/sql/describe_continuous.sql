SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM {exam_values}
WHERE continuous
GROUP BY feature
