WITH judged AS (
    SELECT batch_id, model_version, context, true_label AS label, prediction FROM {distinct_predictions}
), sides AS (
    SELECT * FROM {scores}
)
SELECT batch_id, model_version, a.n_records AS n_original, b.n_records AS n_drift,
    a.balanced_accuracy AS acc_original, b.balanced_accuracy AS acc_drift,
    if(abs(acc_original - acc_drift) < 1e-12, 0, acc_original - acc_drift) AS degradation
FROM sides a JOIN sides b USING (batch_id, model_version)
WHERE a.context = 'baseline_validation' AND b.context = 'drift_validation'
