WITH sides AS (
    SELECT round_id, run_name, unnest(['No Disease', 'Disease']) AS row_name, unnest([tn, tp]) AS hits,
        unnest([tn + fn, tp + fp]) AS called, unnest([tn + fp, tp + fn]) AS support
    FROM {holdout_scores}
), classes AS (
    SELECT round_id, run_name, row_name,
        coalesce(hits / nullif(called, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(called + support, 0), 0) AS f1_score,
        support
    FROM sides
)
SELECT * FROM classes
UNION ALL
SELECT round_id, run_name, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY round_id, run_name
UNION ALL
SELECT round_id, run_name, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY round_id, run_name
UNION ALL
SELECT round_id, run_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM sides GROUP BY round_id, run_name
