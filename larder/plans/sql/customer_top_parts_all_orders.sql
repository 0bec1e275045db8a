-- customer_top_parts_all_orders: DuckDB statement of the same result, used as a test oracle.
WITH totals AS (
    SELECT o.o_custkey, l.l_partkey,
           sum(CAST(l.l_quantity AS DECIMAL(22, 6))) AS qty,
           sum(CAST(l.l_extendedprice AS DECIMAL(22, 6))) AS spend
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
    WHERE o.o_custkey IS NOT NULL
    GROUP BY o.o_custkey, l.l_partkey
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY spend DESC NULLS FIRST, l_partkey NULLS FIRST) AS pr
    FROM totals
)
SELECT o_custkey, CAST(pr AS INTEGER) AS part_rank, l_partkey, CAST(qty AS DOUBLE) AS quantity,
       CAST(spend AS DOUBLE) AS spend
FROM ranked WHERE pr <= 3
