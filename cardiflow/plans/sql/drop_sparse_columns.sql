WITH shares AS (
    SELECT column_name, avg((value IS NULL)::INT) AS missing_share, missing_share > 0.3 AS dropped
    FROM (SELECT * EXCLUDE (record_id, source, target) FROM {raw_exams})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT *, CASE WHEN NOT dropped THEN row_number() OVER (PARTITION BY dropped ORDER BY list_position(
    ['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'restecg', 'thalach', 'exang', 'oldpeak',
     'slope', 'ca', 'thal'], column_name))::INT END AS kept_position
FROM shares
