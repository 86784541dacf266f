WITH marked AS (
    SELECT *, coalesce(o_orderdate < TIMESTAMP '1997-01-01', false) AS is_train FROM orders
), customers AS (
    SELECT o_custkey AS category, count(*) AS n, rank() OVER (ORDER BY o_custkey) - 1 AS code
    FROM marked WHERE is_train AND o_custkey IS NOT NULL GROUP BY o_custkey
), priorities AS (
    SELECT o_orderpriority AS category, count(*) AS n, rank() OVER (ORDER BY o_orderpriority) - 1 AS code
    FROM marked WHERE is_train AND o_orderpriority IS NOT NULL GROUP BY o_orderpriority
), filled AS (
    SELECT o_orderkey, is_train,
        coalesce(o_custkey, (SELECT first(category ORDER BY n DESC, code) FROM customers)) AS customer,
        coalesce(o_orderpriority, (SELECT first(category ORDER BY n DESC, code) FROM priorities)) AS priority
    FROM marked
)
SELECT o_orderkey, is_train,
    coalesce(customers.code, -1) AS custkey_code, coalesce(priorities.code, -1) AS priority_code
FROM filled
LEFT JOIN customers ON filled.customer = customers.category
LEFT JOIN priorities ON filled.priority = priorities.category
