WITH models AS (
    SELECT * FROM saved_models WHERE model_version = '1.0'
), subjects AS (
    SELECT request_id AS id, * FROM {distinct_requests}
), flagged AS (
    SELECT request_id, batch_id, requested_at,
        coalesce(list(feature ORDER BY place) FILTER (value < low OR value > high), []) AS violations
    FROM {request_values}
    GROUP BY ALL
)
SELECT request_id, batch_id, requested_at, prediction, probability_no_disease, probability_disease,
    class_name AS label, violations
FROM flagged JOIN {answers} ON id = request_id
