-- The enclosing statement's `observed` (cohort, feature, value) with quartiles and Tukey's fences.
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
    coalesce(value < lower_bound - 1e-9 OR value > upper_bound + 1e-9, false) AS outlying
FROM observed
JOIN (
    SELECT cohort, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM observed
    GROUP BY ALL
) USING (cohort, feature)
