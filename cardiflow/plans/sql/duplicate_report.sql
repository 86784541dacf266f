SELECT source, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_distinct,
    n_rows - n_distinct AS n_dropped, max(n_copies) AS max_copies
FROM {distinct_exams}
GROUP BY source
