-- One exam of each group of copies, with its binary label.
SELECT min(record_id) AS record_id, * EXCLUDE (record_id), count(*) AS n_copies,
    coalesce(target > 0, false)::INT AS label
FROM {raw_exams}
GROUP BY ALL
