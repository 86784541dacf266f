WITH models AS (
    SELECT * FROM saved_models
), subjects AS (
    SELECT [record_id, shift] AS id, * REPLACE (chol + shift AS chol)
    FROM {distinct_exams}, (VALUES (0), (30)) AS shifts (shift)
), compared AS (
    SELECT model_version, record_id, label,
        arg_min(prediction, shift) AS original, arg_max(prediction, shift) AS shifted
    FROM subjects JOIN {answers} USING (id)
    GROUP BY ALL
)
SELECT model_version, count(*) AS n_records, count(*) FILTER (original <> shifted) AS n_changed,
    list_avg([avg(1 - original) FILTER (label = 0), avg(original) FILTER (label = 1)]) AS acc_original,
    list_avg([avg(1 - shifted) FILTER (label = 0), avg(shifted) FILTER (label = 1)]) AS acc_drift,
    acc_original - acc_drift AS degradation
FROM compared
GROUP BY model_version
