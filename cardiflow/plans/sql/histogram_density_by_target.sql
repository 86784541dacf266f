WITH binned AS (
    SELECT feature, label, min(value) OVER (PARTITION BY feature) AS origin,
        (max(value) OVER (PARTITION BY feature) - origin) / 50 AS width,
        least(floor((value - origin) / width + 1e-9), 49) AS own_bin
    FROM {exam_values}
    WHERE continuous AND value IS NOT NULL
)
SELECT feature, label, bin::INT AS bin, origin + bin * width AS bin_left,
    count(*) FILTER (own_bin = bin) AS n_values, n_values / (count(*) * width) AS density
FROM binned, range(50) AS bins (bin)
WHERE width > 0
GROUP BY feature, label, bin, origin, width
