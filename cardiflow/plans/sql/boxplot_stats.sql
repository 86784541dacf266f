WITH observed AS (
    SELECT unnest([if(label = 1, 'Disease', 'No Disease'), 'All']) AS cohort, feature, value
    FROM {exam_values}
    WHERE continuous AND value IS NOT NULL
)
SELECT feature, cohort, count(*) AS n_values, q1, median, q3,
    min(value) FILTER (NOT outlying) AS whisker_low,
    max(value) FILTER (NOT outlying) AS whisker_high,
    count(*) FILTER (outlying) AS n_fliers
FROM {fenced}
GROUP BY ALL
