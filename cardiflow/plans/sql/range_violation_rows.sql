SELECT request_id, batch_id, list(feature ORDER BY place) AS violations
FROM {request_values}
WHERE value < low OR value > high
GROUP BY ALL
