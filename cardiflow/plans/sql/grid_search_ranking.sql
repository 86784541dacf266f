WITH ranked AS (
    SELECT round_id, run_name, grid_point, count(*)::INT AS n_folds, avg(recall) AS mean_recall,
        rank() OVER (PARTITION BY round_id, run_name ORDER BY round(avg(recall), 10) DESC)::INT AS recall_rank
    FROM {validation_scores}
    WHERE fold IS NOT NULL AND grid_point IS NOT NULL
    GROUP BY round_id, run_name, grid_point
)
SELECT *,
    grid_point = min(grid_point) FILTER (recall_rank = 1) OVER (PARTITION BY round_id, run_name) AS is_best
FROM ranked
