-- The asymptotic Kolmogorov-Smirnov test of the enclosing statement's
-- `samples` (cohort, feature, value, is_current).
WITH steps AS (
    SELECT cohort, feature,
        count(*) FILTER (NOT is_current) OVER upto AS i, count(*) FILTER (is_current) OVER upto AS j,
        count(*) FILTER (NOT is_current) OVER whole AS n, count(*) FILTER (is_current) OVER whole AS m
    FROM samples
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY cohort, feature), upto AS (PARTITION BY cohort, feature ORDER BY value)
)
SELECT cohort, feature, n AS n_reference, m AS n_current, stat,
    CASE WHEN stat ** 2 * n * m / (n + m) < 0.01 THEN 1 ELSE 2 * list_sum(list_transform(range(1, 101),
        lambda k: (-1) ** (k - 1) * exp(-2 * k * k * stat * stat * n * m / (n + m)))) END AS p
FROM (
    SELECT cohort, feature, n, m, max(abs(i * m - j * n)) / (n * m) AS stat
    FROM steps
    WHERE n > 0 AND m > 0
    GROUP BY cohort, feature, n, m
)
