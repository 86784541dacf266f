SELECT line_id, age, trestbps, chol, thalach, oldpeak, sex, cp, fbs, restecg, exang,
    coalesce(target > 0, false)::INT AS target
FROM (
    SELECT min(line_id) AS line_id, * EXCLUDE (line_id)
    FROM {typed_site_lines}
    WHERE status = 'ok'
    GROUP BY ALL
)
