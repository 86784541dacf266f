WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS ill, (n + 4) // 5 AS held_out,
        coalesce((2 * held_out * ill + n) // nullif(2 * n, 0), 0) AS ill_held_out
    FROM {distinct_exams}
), sides AS (
    SELECT unnest(['train', 'test']) AS split_name, unnest([n - held_out, held_out]) AS n_records,
        unnest([ill - ill_held_out, ill_held_out]) AS n_disease
    FROM sizes
)
SELECT split_name, n_records, n_records - n_disease AS n_no_disease, n_disease,
    n_disease / nullif(n_records, 0) AS target_mean
FROM sides
