-- urgent_top_parts: DuckDB statement of the same result, used as a test oracle.
WITH urgent AS (
    SELECT o.o_orderkey, c.c_custkey, o.o_totalprice, o.o_orderdate,
           row_number() OVER (PARTITION BY c.c_custkey ORDER BY o.o_totalprice DESC NULLS FIRST, o.o_orderkey) AS rn
    FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
),
part_totals AS (
    SELECT u.c_custkey, l.l_partkey,
           sum(CAST(l.l_quantity AS DECIMAL(22, 6))) AS qty,
           sum(CAST(l.l_extendedprice AS DECIMAL(22, 6))) AS spend
    FROM lineitem l JOIN urgent u ON l.l_orderkey = u.o_orderkey
    GROUP BY u.c_custkey, l.l_partkey
),
parts AS (
    SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY spend DESC NULLS FIRST, l_partkey NULLS FIRST) AS pr
    FROM part_totals
)
SELECT c_custkey, CAST(pr AS INTEGER) AS part_rank, l_partkey,
       CAST(qty AS DOUBLE) AS quantity_ordered, CAST(spend AS DOUBLE) AS total_spent_on_part
FROM parts WHERE pr <= 3
