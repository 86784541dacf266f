WITH samples AS (
    SELECT 0 AS cohort, feature, value, l_returnflag = 'N' AS is_current
    FROM {line_item_values}
    WHERE l_returnflag IN ('R', 'N')
)
SELECT feature AS column_name,
    n_reference, n_current, stat, round(p, 4) AS p_value, p < 0.05 AS drift
FROM {ks_tests}
