SELECT column_name, if(column_name = 'source', 'string', 'double') AS dtype,
    count(*) - count(value) AS missing_count,
    round_even(10000 * missing_count / count(*), 0) / 100 AS missing_ratio_pct,
    row_number() OVER (ORDER BY missing_count DESC, dtype, column_name)::INT AS sort_no
FROM (SELECT COLUMNS(* EXCLUDE (record_id))::VARCHAR FROM {raw_exams})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
