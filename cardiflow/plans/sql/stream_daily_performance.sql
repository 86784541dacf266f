WITH judged AS (
    SELECT scored_at::DATE AS scored_day, model_version, coalesce(context, 'inference') AS context,
        true_label AS label, prediction
    FROM {distinct_predictions}
)
SELECT scored_day, model_version, context, tn, fp, fn, tp, balanced_accuracy FROM {scores}
