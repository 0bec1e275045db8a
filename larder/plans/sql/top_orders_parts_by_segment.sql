-- top_orders_parts_by_segment: DuckDB statement of the same result, used as a test oracle.
WITH urgent AS (
    SELECT c.c_mktsegment, o.o_orderpriority, o.o_orderkey, c.c_custkey, o.o_totalprice, o.o_orderdate,
           row_number() OVER (PARTITION BY c.c_mktsegment, o.o_orderpriority, c.c_custkey
                              ORDER BY o.o_totalprice DESC NULLS FIRST, o.o_orderkey) AS rn
    FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE c.c_mktsegment IS NOT NULL AND o.o_orderpriority IS NOT NULL
),
summary AS (
    SELECT c_mktsegment, o_orderpriority, c_custkey, max(CAST(o_orderdate AS DATE)) AS last_order_date,
           string_agg(CAST(o_orderkey AS VARCHAR), ', ' ORDER BY rn) AS order_number,
           CAST(sum(CAST(o_totalprice AS DECIMAL(22, 6))) AS DOUBLE) AS total_spent
    FROM urgent WHERE rn <= 3 GROUP BY c_mktsegment, o_orderpriority, c_custkey
),
part_totals AS (
    SELECT u.c_mktsegment, u.o_orderpriority, u.c_custkey, l.l_partkey,
           sum(CAST(l.l_quantity AS DECIMAL(22, 6))) AS qty,
           sum(CAST(l.l_extendedprice AS DECIMAL(22, 6))) AS spend
    FROM lineitem l JOIN urgent u ON l.l_orderkey = u.o_orderkey
    GROUP BY u.c_mktsegment, u.o_orderpriority, u.c_custkey, l.l_partkey
),
parts AS (
    SELECT *, row_number() OVER (PARTITION BY c_mktsegment, o_orderpriority, c_custkey
                                 ORDER BY spend DESC NULLS FIRST, l_partkey NULLS FIRST) AS pr
    FROM part_totals
)
SELECT s.c_mktsegment, s.o_orderpriority, s.c_custkey, s.last_order_date, s.order_number, s.total_spent,
       max(CASE WHEN p.pr = 1 THEN p.l_partkey END) AS part_1_key,
       CAST(max(CASE WHEN p.pr = 1 THEN p.qty END) AS DOUBLE) AS part_1_quantity,
       CAST(max(CASE WHEN p.pr = 1 THEN p.spend END) AS DOUBLE) AS part_1_total_spent,
       max(CASE WHEN p.pr = 2 THEN p.l_partkey END) AS part_2_key,
       CAST(max(CASE WHEN p.pr = 2 THEN p.qty END) AS DOUBLE) AS part_2_quantity,
       CAST(max(CASE WHEN p.pr = 2 THEN p.spend END) AS DOUBLE) AS part_2_total_spent,
       max(CASE WHEN p.pr = 3 THEN p.l_partkey END) AS part_3_key,
       CAST(max(CASE WHEN p.pr = 3 THEN p.qty END) AS DOUBLE) AS part_3_quantity,
       CAST(max(CASE WHEN p.pr = 3 THEN p.spend END) AS DOUBLE) AS part_3_total_spent
FROM summary s LEFT JOIN parts p
  ON p.c_mktsegment = s.c_mktsegment AND p.o_orderpriority = s.o_orderpriority AND p.c_custkey = s.c_custkey
 AND p.pr <= 3
GROUP BY s.c_mktsegment, s.o_orderpriority, s.c_custkey, s.last_order_date, s.order_number, s.total_spent
