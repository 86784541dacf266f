WITH models AS (SELECT * FROM saved_models),
    subjects AS (SELECT record_id AS id, * FROM {distinct_exams}),
    judged AS (SELECT model_version, family, label, prediction FROM subjects JOIN {answers} USING (id))
SELECT model_version, family, tn, fp, fn, tp, balanced_accuracy, "precision", recall, f1_score,
    row_number() OVER (ORDER BY recall DESC, model_version) = 1 AS is_best
FROM {scores}
