SELECT source, file_name, count(line) > 0 AS present, count(line) AS n_lines,
    sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM sites LEFT JOIN site_lines USING (file_name)
GROUP BY ALL
