WITH printable AS (
    SELECT *, regexp_replace(
        printf('[%.4f, %.4f]', probability_no_disease, probability_disease),
        '(\.\d+?)0*\b', '\1', 'g') AS pair
    FROM {distinct_predictions}
    WHERE isfinite(probability_no_disease) AND isfinite(probability_disease)
)
SELECT min(prediction_id) AS first_prediction_id, concat_ws(chr(10),
    'Timestamp: ' || strftime(scored_at, '%Y-%m-%d %H:%M:%S'),
    'Model version: ' || model_version,
    'Context: ' || context,
    'Input shape: (' || count(*) || ', 10)',
    'Predictions: ' || list(prediction ORDER BY prediction_id)::VARCHAR,
    'Probabilities: [' || string_agg(pair, ', ' ORDER BY prediction_id) || ']',
    CASE WHEN count(true_label) = count(*)
         THEN 'True labels: ' || list(true_label ORDER BY prediction_id)::VARCHAR END
) AS block
FROM printable
GROUP BY batch_id, scored_at, model_version, context
