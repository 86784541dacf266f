SELECT record_id, age, trestbps, chol, thalach, oldpeak, sex, cp, fbs, restecg, exang, label
FROM {distinct_exams}
WHERE target IS NOT NULL
