SELECT
    l_orderkey,
    l_linenumber::BIGINT AS l_linenumber,
    strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') AS ordered_at,
    strftime(l_shipdate, '%Y-%m-%d %H:%M:%S') AS shipped_at,
    c_mktsegment AS segment,
    n_name AS nation_name,
    if(isfinite(net), net, NULL) AS net_amount
FROM (SELECT *, l_extendedprice * (1 - l_discount) AS net FROM lineitem)
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
