SELECT prediction_id, batch_id,
    row_number() OVER (
        PARTITION BY batch_id, scored_at, model_version, context ORDER BY prediction_id) AS patient_no,
    if(prediction = 1, 'Heart Disease', 'No Heart Disease') AS finding,
    CASE WHEN isfinite(probability_disease) THEN 100 * probability_disease END AS disease_pct
FROM {distinct_predictions}
