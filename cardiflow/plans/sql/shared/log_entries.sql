-- One typed row per entry of the text logs.
WITH trimmed AS (
    SELECT log_name, line_id, trim(line, e' \t\r') AS line FROM log_lines
), numbered AS (
    SELECT *, count_if(line = '') OVER (PARTITION BY log_name ORDER BY line_id) AS entry_no,
        count_if(line = '') OVER (PARTITION BY log_name) AS n_blanks,
        trim(line[:instr(line, ':') - 1], e' \t\r') AS key,
        trim(line[instr(line, ':') + 1:], e' \t\r') AS value
    FROM trimmed
), gathered AS (
    SELECT log_name, min(line_id) AS entry_line, bool_or(entry_no < n_blanks) AS closed,
        arg_max(value, line_id) FILTER (key = 'Timestamp') AS time_text,
        arg_max(value, line_id) FILTER (key = 'Predictions') AS predictions_text,
        arg_max(value, line_id) FILTER (key = 'Probabilities') AS pairs_text,
        arg_max(value, line_id) FILTER (key = 'True labels') AS labels_text,
        coalesce(arg_max(value, line_id) FILTER (key = 'Context'), 'inference') AS context,
        coalesce(arg_max(value, line_id) FILTER (key = 'Model version'), '1.0') AS model_version
    FROM numbered
    WHERE contains(line, ':')
    GROUP BY log_name, entry_no
), typed AS (
    SELECT *,
        replace('\[( *|N(,N)*)\]', 'N', ' *-?(0|[1-9][0-9]{0,8}) *') AS integer_list,
        replace('\[( *|P(,P)*)\]', 'P', ' *\[ *-?\d+\.\d+ *, *-?\d+\.\d+ *\] *') AS pair_list,
        try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS some_time,
        CASE WHEN some_time::VARCHAR = time_text AND isfinite(some_time) THEN some_time END AS logged_at,
        CASE WHEN regexp_full_match(predictions_text, integer_list)
             THEN try_cast(predictions_text AS INT[]) END AS predictions,
        CASE WHEN regexp_full_match(labels_text, integer_list)
             THEN try_cast(labels_text AS INT[]) END AS true_labels,
        CASE WHEN regexp_full_match(pairs_text, pair_list)
             THEN try_cast(pairs_text AS DOUBLE[][]) END AS probabilities
    FROM gathered
)
SELECT entry_line, log_name, closed, logged_at, context, model_version,
    predictions, true_labels, probabilities,
    CASE WHEN '' IN (coalesce(time_text, ''), coalesce(predictions_text, ''), coalesce(labels_text, ''))
         THEN 'missing_field'
         WHEN logged_at IS NULL OR predictions IS NULL OR true_labels IS NULL THEN 'unreadable'
         WHEN len(predictions) <> len(true_labels) OR len(predictions) = 0 THEN 'bad_length'
         ELSE 'ok' END AS status
FROM typed
