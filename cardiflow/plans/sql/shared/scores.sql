-- Confusion counts and scores of the enclosing statement's `judged` (label, prediction), grouped
-- by all its other columns.
SELECT *, tn + fp + fn + tp AS n_records,
    list_avg([tn / nullif(tn + fp, 0), tp / nullif(tp + fn, 0)]) AS balanced_accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (
    SELECT * EXCLUDE (label, prediction),
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM judged
    WHERE label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY ALL
)
