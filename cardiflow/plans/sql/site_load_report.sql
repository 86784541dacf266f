WITH arrived AS (
    SELECT file_name, count(*) AS n_lines FROM site_lines GROUP BY file_name
), copies AS (
    SELECT * EXCLUDE (line_id), count(*) AS n FROM {typed_site_lines} GROUP BY ALL
)
SELECT source, file_name,
    coalesce(any_value(n_lines), 0) AS n_lines,
    coalesce(sum(n) FILTER (status <> 'ok'), 0)::BIGINT AS n_rejected,
    coalesce(sum(n - 1) FILTER (status = 'ok'), 0)::BIGINT AS n_duplicates,
    count(*) FILTER (status = 'ok') AS n_records
FROM sites
LEFT JOIN arrived USING (file_name)
LEFT JOIN copies USING (source)
GROUP BY source, file_name
