SELECT DISTINCT prediction_id, outcome_id, request_id, model_version, prediction, confirmed_at,
    (target > 0)::INT AS true_label, prediction = (target > 0)::INT AS correct
FROM predictions JOIN outcomes USING (request_id)
WHERE coalesce(context, 'inference') = 'inference' AND target IS NOT NULL
    AND confirmed_at BETWEEN scored_at AND scored_at + INTERVAL 30 DAY
