WITH judged AS (
    SELECT batch_id, scored_at, model_version, context, true_label AS label, prediction
    FROM {distinct_predictions}
)
SELECT batch_id, scored_at, model_version, context, n_records AS n_labelled, balanced_accuracy
FROM {scores}
