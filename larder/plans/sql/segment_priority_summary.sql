-- segment_priority_summary: DuckDB statement of the same result, used as a test oracle.
SELECT c.c_mktsegment, o.o_orderpriority, count(*) AS n_orders, count(DISTINCT c.c_custkey) AS n_customers,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(22, 6))) AS DOUBLE) AS total_price,
       max(CAST(o.o_orderdate AS DATE)) AS last_order_date
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment, o.o_orderpriority
