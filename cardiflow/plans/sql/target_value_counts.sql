SELECT row_number() OVER (ORDER BY target NULLS LAST)::INT AS sort_no, target, count(*) AS n_records
FROM {raw_exams}
GROUP BY target
