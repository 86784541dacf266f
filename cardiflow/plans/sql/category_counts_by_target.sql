SELECT feature, value AS category, label, count(*) AS n_records
FROM {exam_values}
WHERE NOT continuous AND value IS NOT NULL
GROUP BY ALL
