SELECT entry_line, log_name, status, logged_at, context, model_version, predictions, true_labels
FROM {log_entries}
