-- Scores per run, grid point and fold; both are null for a run's hold-out.
WITH judged AS (
    SELECT round_id, run_name, grid_point, fold, label, prediction FROM eval_predictions
)
SELECT * FROM {scores}
