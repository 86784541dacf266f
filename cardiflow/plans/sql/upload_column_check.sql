SELECT upload_id,
    list_filter(needed, lambda c: NOT list_contains(header, c)) AS missing_columns,
    list_filter(header, lambda c, i:
        list_position(header, c) = i AND c <> 'target' AND NOT list_contains(needed, c)) AS extra_columns,
    list_contains(header, 'target') AS has_target,
    len(data_lines) AS n_rows
FROM {upload_files}, (SELECT list(feature ORDER BY place) AS needed FROM {features})
