WITH subjects AS (
    SELECT request_id AS id, date_trunc('week', requested_at)::DATE AS week_start, *
    FROM {distinct_requests}
), weeks AS (
    SELECT week_start, count(*) AS n_requests FROM subjects GROUP BY ALL
), samples AS (
    SELECT week_start AS cohort, feature, value, false AS is_current
    FROM {exam_values}, weeks
    WHERE continuous
    UNION ALL
    SELECT date_trunc('week', requested_at)::DATE, feature, value, true
    FROM {request_values}
    WHERE continuous
), drifts AS (
    SELECT cohort AS week_start, max(stat) AS max_stat,
        list(feature ORDER BY place) FILTER (p < 0.05) AS drifted
    FROM {ks_tests} JOIN {features} USING (feature)
    GROUP BY cohort
), models AS (
    SELECT * FROM saved_models WHERE model_version = '1.0'
), judged AS (
    SELECT week_start, label, prediction
    FROM subjects JOIN {answers} USING (id) JOIN {truths} USING (request_id)
)
SELECT week_start, n_requests, max_stat, coalesce(drifted, []) AS drifted_features,
    coalesce(n_records, 0) AS n_labelled, balanced_accuracy
FROM weeks LEFT JOIN drifts USING (week_start) LEFT JOIN {scores} USING (week_start)
