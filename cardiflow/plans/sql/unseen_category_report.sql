SELECT feature, value AS category, count(*) AS n_requests, count(DISTINCT batch_id) AS n_batches,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM {request_values} ANTI JOIN {exam_values} USING (feature, value)
WHERE NOT continuous AND value IS NOT NULL
GROUP BY ALL
