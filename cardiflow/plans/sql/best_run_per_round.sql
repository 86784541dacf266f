SELECT round_id, count(*) OVER (PARTITION BY round_id)::INT AS n_candidates, run_name,
    balanced_accuracy, "precision", recall, f1_score
FROM {tracked_runs}
WHERE recall IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY recall DESC, started) = 1
