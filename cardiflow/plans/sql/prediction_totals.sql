SELECT min(prediction_id) AS first_prediction_id, batch_id, scored_at, model_version, context,
    count(*) AS n_patients,
    count(*) FILTER (prediction = 0) AS n_no_disease, count(*) FILTER (prediction = 1) AS n_disease
FROM {distinct_predictions}
GROUP BY ALL
