SELECT round_id, run_name, tn, fp, fn, tp, [[tn, fp], [fn, tp]]::VARCHAR AS matrix_json
FROM {holdout_scores}
