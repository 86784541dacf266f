-- Preprocessing fitted to the enclosing statement's `training` (fold, feature, continuous, value).
WITH modes AS (
    SELECT fold, feature, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT fold, feature, value, count(value) AS n FROM training GROUP BY ALL)
    GROUP BY ALL
), fills AS (
    SELECT fold, feature, CASE WHEN continuous THEN median(value) ELSE commonest END AS fill
    FROM training JOIN modes USING (fold, feature)
    GROUP BY fold, feature, continuous, commonest
)
SELECT fold, feature, continuous, fill, count(*) AS n_train,
    CASE WHEN continuous THEN avg(coalesce(value, fill)) END AS center,
    CASE WHEN NOT continuous THEN NULL
         WHEN min(value) = max(value) THEN 1
         ELSE stddev_pop(coalesce(value, fill)) END AS spread,
    list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL AND NOT continuous) AS categories
FROM training JOIN fills USING (fold, feature)
GROUP BY fold, feature, continuous, fill
