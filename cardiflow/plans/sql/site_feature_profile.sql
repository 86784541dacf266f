SELECT source, feature, count(*) AS n_records, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, avg(value) AS mean,
    quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
FROM {exam_values}
WHERE continuous
GROUP BY ALL
