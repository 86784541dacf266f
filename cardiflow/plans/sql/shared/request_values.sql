-- One row per distinct request and feature.
SELECT request_id, batch_id, source, requested_at, features.*,
    [age, trestbps, chol, thalach, oldpeak, sex, cp, fbs, restecg, exang][place] AS value
FROM {distinct_requests}, {features}
