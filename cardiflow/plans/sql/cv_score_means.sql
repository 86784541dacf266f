SELECT round_id, run_name, count(*)::INT AS n_folds,
    avg(balanced_accuracy) AS cv_balanced_accuracy_mean, avg("precision") AS cv_precision_mean,
    avg(recall) AS cv_recall_mean, avg(f1_score) AS cv_f1_score_mean
FROM {validation_scores}
WHERE fold IS NOT NULL AND grid_point IS NULL
GROUP BY ALL
