SELECT
    strftime(o_orderdate, '%Y-%m-01 00:00:00') AS order_month,
    o_orderstatus AS status,
    count(*) AS n_orders,
    sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS revenue
FROM orders
GROUP BY ALL
