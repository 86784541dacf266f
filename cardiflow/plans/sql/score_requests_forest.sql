WITH models AS (SELECT * FROM saved_models WHERE family = 'forest'),
    subjects AS (SELECT request_id AS id, * FROM {distinct_requests})
SELECT model_version, id AS request_id, prediction, probability_no_disease, probability_disease,
    class_name AS label
FROM {answers}
