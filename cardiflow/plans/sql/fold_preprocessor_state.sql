WITH dealt AS (
    SELECT *, (dense_rank() OVER (PARTITION BY label ORDER BY record_id) - 1) % 5 AS own_fold
    FROM {exam_values}
), training AS (
    SELECT * FROM dealt, range(5) AS folds (fold) WHERE fold <> own_fold
)
SELECT fold::INT AS fold, feature, n_train, fill, center, spread,
    CASE WHEN NOT continuous THEN coalesce(len(categories), 0)::INT END AS n_categories
FROM {learned}
