SELECT source, count(*) AS n_records,
    row_number() OVER (ORDER BY count(*) DESC, source)::INT AS size_rank,
    avg(if(target > 0, 0, 1)) AS no_disease_ratio, avg(if(target > 0, 1, 0)) AS disease_ratio
FROM {raw_exams}
GROUP BY source
