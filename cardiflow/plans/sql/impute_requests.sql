SELECT
    request_id,
    max(coalesce(value, fill)) FILTER (feature = 'age') AS age,
    max(coalesce(value, fill)) FILTER (feature = 'trestbps') AS trestbps,
    max(coalesce(value, fill)) FILTER (feature = 'chol') AS chol,
    max(coalesce(value, fill)) FILTER (feature = 'thalach') AS thalach,
    max(coalesce(value, fill)) FILTER (feature = 'oldpeak') AS oldpeak,
    max(coalesce(value, fill)) FILTER (feature = 'sex') AS sex,
    max(coalesce(value, fill)) FILTER (feature = 'cp') AS cp,
    max(coalesce(value, fill)) FILTER (feature = 'fbs') AS fbs,
    max(coalesce(value, fill)) FILTER (feature = 'restecg') AS restecg,
    max(coalesce(value, fill)) FILTER (feature = 'exang') AS exang,
    (count(*) - count(value))::INT AS n_missing
FROM {request_values} LEFT JOIN {exam_state} USING (feature)
GROUP BY request_id
