SELECT entry_line, generate_subscripts(predictions, 1)::INT AS item_no, logged_at, model_version,
    unnest(predictions) AS prediction,
    unnest(if(len(true_labels) = len(predictions), true_labels, [])) AS true_label,
    unnest(if(len(probabilities) = len(predictions), probabilities, []))[2] AS probability_disease
FROM {log_entries}
WHERE logged_at IS NOT NULL AND len(predictions) > 0
