WITH tracked AS (
    SELECT round_id, run_name, item, value_num, true AS is_tracked FROM {current_items} WHERE kind = 'metric'
), fresh AS (
    SELECT round_id, run_name,
        unnest(['balanced_accuracy', 'precision', 'recall', 'f1_score']) AS item,
        unnest([balanced_accuracy, "precision", recall, f1_score]) AS score
    FROM {holdout_scores}
)
SELECT round_id, run_name, item, coalesce(score, value_num) AS metric_value,
    CASE WHEN score IS NULL THEN 'kept' WHEN is_tracked THEN 'updated' ELSE 'inserted' END AS change_kind
FROM tracked FULL JOIN fresh USING (round_id, run_name, item)
