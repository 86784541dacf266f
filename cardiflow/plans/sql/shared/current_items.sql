-- The latest entry of each run's items, and the run's first entry.
SELECT round_id, run_name, kind, item, value_text,
    CASE WHEN isfinite(value_num) THEN value_num END AS value_num,
    min(entry_id) OVER (PARTITION BY round_id, run_name) AS started
FROM run_records
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY round_id, run_name, kind, item)
