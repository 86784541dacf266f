SELECT feature, low AS min_allowed, high AS max_allowed,
    min(value) AS observed_min, max(value) AS observed_max,
    count(*) FILTER (value < low OR value > high) AS n_violations
FROM {exam_values}
GROUP BY ALL
