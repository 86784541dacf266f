SELECT round_id, run_name, n_records, balanced_accuracy, "precision", recall, f1_score
FROM {holdout_scores}
