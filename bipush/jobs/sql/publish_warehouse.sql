SELECT
    'nation' AS table_name,
    (SELECT count(*) FROM (DESCRIBE nation))::INTEGER AS n_columns,
    'none' AS retention,
    count(*) AS n_rows,
    count(DISTINCT n_nationkey) AS n_keys,
    min(n_nationkey)::BIGINT AS min_key,
    max(n_nationkey)::BIGINT AS max_key
FROM nation
UNION ALL
SELECT
    'customer' AS table_name,
    (SELECT count(*) FROM (DESCRIBE customer))::INTEGER AS n_columns,
    'none' AS retention,
    count(*) AS n_rows,
    count(DISTINCT c_custkey) AS n_keys,
    min(c_custkey)::BIGINT AS min_key,
    max(c_custkey)::BIGINT AS max_key
FROM customer
UNION ALL
SELECT
    'orders' AS table_name,
    (SELECT count(*) FROM (DESCRIBE orders))::INTEGER AS n_columns,
    'none' AS retention,
    count(*) AS n_rows,
    count(DISTINCT o_orderkey) AS n_keys,
    min(o_orderkey)::BIGINT AS min_key,
    max(o_orderkey)::BIGINT AS max_key
FROM orders
UNION ALL
SELECT
    'lineitem' AS table_name,
    (SELECT count(*) FROM (DESCRIBE lineitem))::INTEGER AS n_columns,
    'none' AS retention,
    count(*) AS n_rows,
    count(DISTINCT l_orderkey) AS n_keys,
    min(l_orderkey)::BIGINT AS min_key,
    max(l_orderkey)::BIGINT AS max_key
FROM lineitem
