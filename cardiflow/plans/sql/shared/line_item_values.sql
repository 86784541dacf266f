-- One row per line item and amount.
SELECT l_returnflag, feature, CASE WHEN isfinite(amount) THEN amount END AS value
FROM (
    SELECT l_returnflag,
        unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']) AS feature,
        unnest([l_quantity, l_extendedprice, l_discount, l_tax]) AS amount
    FROM lineitem
)
