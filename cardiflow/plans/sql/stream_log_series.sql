SELECT * EXCLUDE (closed) FROM {log_accuracies} WHERE closed
