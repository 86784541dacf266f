WITH judged AS (
    SELECT source, model_version, label, prediction
    FROM {distinct_predictions}
    JOIN {truths} USING (request_id)
    LEFT JOIN {distinct_requests} USING (request_id)
    WHERE coalesce(context, 'inference') = 'inference'
)
SELECT source, model_version, tn, fp, fn, tp, recall, balanced_accuracy FROM {scores}
