-- urgent_top_orders_summary: DuckDB statement of the same result, used as a test oracle.
WITH urgent AS (
    SELECT o.o_orderkey, c.c_custkey, o.o_totalprice, o.o_orderdate,
           row_number() OVER (PARTITION BY c.c_custkey ORDER BY o.o_totalprice DESC NULLS FIRST, o.o_orderkey) AS rn
    FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
),
summary AS (
    SELECT c_custkey, max(CAST(o_orderdate AS DATE)) AS last_order_date,
           string_agg(CAST(o_orderkey AS VARCHAR), ', ' ORDER BY rn) AS order_number,
           CAST(sum(CAST(o_totalprice AS DECIMAL(22, 6))) AS DOUBLE) AS total_spent
    FROM urgent WHERE rn <= 3 GROUP BY c_custkey
)
SELECT * FROM summary
