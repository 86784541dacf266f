-- One row per tracked run.
SELECT
    round_id,
    run_name,
    max(value_text) FILTER (kind = 'tag' AND item = 'model_family') AS model_family,
    count(*) FILTER (kind = 'tag' AND item = 'tuned' AND value_text = 'True') > 0 AS tuned,
    coalesce(list(item || '=' || value_text ORDER BY item)
        FILTER (kind = 'param' AND value_text IS NOT NULL), []) AS params,
    max(value_num) FILTER (kind = 'metric' AND item = 'balanced_accuracy') AS "balanced_accuracy",
    max(value_num) FILTER (kind = 'metric' AND item = 'precision') AS "precision",
    max(value_num) FILTER (kind = 'metric' AND item = 'recall') AS "recall",
    max(value_num) FILTER (kind = 'metric' AND item = 'f1_score') AS "f1_score",
    max(value_num) FILTER (kind = 'metric' AND item = 'cv_recall_mean') AS "cv_recall_mean",
    max(value_text) FILTER (kind = 'artifact' AND item = 'confusion_matrix') AS confusion_matrix,
    min(started) AS started
FROM {current_items}
GROUP BY round_id, run_name
