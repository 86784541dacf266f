WITH observed AS (
    SELECT 0 AS cohort, feature, value FROM {line_item_values}
    UNION ALL SELECT 0, 'value', CASE WHEN isfinite(value) THEN value END FROM events
)
SELECT feature AS column_name, count(value) AS n_values, q1, median, q3,
    count(*) FILTER (outlying) AS outlier_count
FROM {fenced}
GROUP BY ALL
