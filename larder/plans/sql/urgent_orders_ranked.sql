-- urgent_orders_ranked: DuckDB statement of the same result, used as a test oracle.
SELECT c.c_custkey, o.o_orderkey, o.o_totalprice, CAST(o.o_orderdate AS DATE) AS order_date,
       CAST(row_number() OVER (PARTITION BY c.c_custkey
                               ORDER BY o.o_totalprice DESC NULLS FIRST, o.o_orderkey) AS INTEGER) AS price_rank
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
