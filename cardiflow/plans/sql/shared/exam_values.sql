-- One row per distinct exam and feature.
SELECT record_id, source, label, features.*,
    [age, trestbps, chol, thalach, oldpeak, sex, cp, fbs, restecg, exang][place] AS value
FROM {distinct_exams}, {features}
