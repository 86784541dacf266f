SELECT requested_at::DATE AS request_day, feature, count(*) AS n_requests,
    count(*) - count(value) AS n_missing,
    count(*) FILTER (value < low OR value > high) AS n_violations, n_violations > 0 AS alert
FROM {request_values}
GROUP BY request_day, feature
