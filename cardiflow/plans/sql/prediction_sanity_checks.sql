WITH logged AS (
    SELECT model_version, prediction, probability_no_disease AS healthy, probability_disease AS ill
    FROM {distinct_predictions}
)
SELECT model_version, count(*) AS n_predictions,
    count(*) FILTER (prediction NOT IN (0, 1)) AS n_bad_class,
    count(*) FILTER (isnan(healthy) OR isnan(ill) OR least(healthy, ill) < 0 OR greatest(healthy, ill) > 1)
        AS n_out_of_range,
    count(*) FILTER (isnan(healthy + ill) OR abs(healthy + ill - 1) > 0.00015) AS n_bad_sum,
    count(*) FILTER (NOT isnan(ill) AND (prediction = 1 AND ill < 0.5 OR prediction = 0 AND ill > 0.5))
        AS n_disagree,
    n_bad_class + n_out_of_range + n_bad_sum = 0 AS passed
FROM logged
GROUP BY model_version
