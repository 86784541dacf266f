-- The label of each request whose latest outcome is conclusive.
SELECT request_id, (target > 0)::INT AS label
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1
    AND target IS NOT NULL
