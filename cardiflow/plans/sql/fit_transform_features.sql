WITH coded AS (
    SELECT *, CASE WHEN continuous OR fill IS NULL THEN (coalesce(value, fill) - center) / spread
        ELSE coalesce(list_position(categories, coalesce(value, fill)), 0) - 1 END AS code
    FROM {exam_values} JOIN {exam_state} USING (feature)
)
SELECT
    record_id,
    max(code) FILTER (feature = 'age') AS age,
    max(code) FILTER (feature = 'trestbps') AS trestbps,
    max(code) FILTER (feature = 'chol') AS chol,
    max(code) FILTER (feature = 'thalach') AS thalach,
    max(code) FILTER (feature = 'oldpeak') AS oldpeak,
    max(code) FILTER (feature = 'sex') AS sex,
    max(code) FILTER (feature = 'cp') AS cp,
    max(code) FILTER (feature = 'fbs') AS fbs,
    max(code) FILTER (feature = 'restecg') AS restecg,
    max(code) FILTER (feature = 'exang') AS exang,
    label
FROM coded
GROUP BY record_id, label
