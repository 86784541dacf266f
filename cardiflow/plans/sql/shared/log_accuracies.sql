-- The balanced accuracy of each log entry that can be evaluated.
WITH items AS (
    SELECT entry_line, log_name, logged_at, context, model_version, closed,
        unnest(true_labels) AS truth, unnest(predictions) AS answer
    FROM {log_entries}
    WHERE status = 'ok'
)
SELECT entry_line, log_name, logged_at, avg(recall) AS balanced_accuracy, context, model_version, closed
FROM (SELECT * EXCLUDE (answer), avg((truth = answer)::INT) AS recall FROM items GROUP BY ALL)
GROUP BY ALL
