WITH kept AS (
    SELECT DISTINCT * EXCLUDE (record_id) FROM {raw_exams}
), delivered AS (
    SELECT * EXCLUDE (line_id, status) FROM {typed_site_lines} WHERE status = 'ok'
), tagged AS (
    SELECT source, 'before' AS tag FROM kept
    UNION ALL SELECT source, 'delivered' FROM delivered
    UNION ALL SELECT source, 'inserted' FROM (SELECT * FROM delivered EXCEPT SELECT * FROM kept)
)
SELECT source,
    count(*) FILTER (tag = 'before') AS n_before,
    count(*) FILTER (tag = 'delivered') AS n_delivered,
    count(*) FILTER (tag = 'inserted') AS n_inserted,
    n_before + n_inserted AS n_after
FROM tagged
GROUP BY source
