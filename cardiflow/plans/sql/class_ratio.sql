SELECT if(label = 1, 'Disease', 'No Disease') AS class_name, count(*) AS n_records,
    round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS ratio_pct
FROM {distinct_exams}
GROUP BY label
