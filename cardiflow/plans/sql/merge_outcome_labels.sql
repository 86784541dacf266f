SELECT prediction_id, request_id, coalesce(label, logged) AS true_label,
    CASE WHEN label IS NOT NULL THEN 'outcome' WHEN logged IS NOT NULL THEN 'log' ELSE 'none' END
        AS label_origin
FROM (SELECT DISTINCT prediction_id, request_id, true_label AS logged FROM predictions)
LEFT JOIN {truths} USING (request_id)
