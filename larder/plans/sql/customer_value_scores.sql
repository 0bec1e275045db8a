-- customer_value_scores: DuckDB statement of the same result, used as a test oracle.
WITH customers AS (
    SELECT o_custkey, max(CAST(o_orderdate AS DATE)) AS last_order_date, count(*) AS n_orders,
           sum(CAST(o_totalprice AS DECIMAL(22, 6))) AS total
    FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
SELECT o_custkey, last_order_date, n_orders, CAST(total AS DOUBLE) AS total_spent,
       CAST(ceil(5 * (count(*) OVER (ORDER BY last_order_date NULLS FIRST)) / count(*) OVER ()) AS INTEGER) AS recency_score,
       CAST(ceil(5 * (count(*) OVER (ORDER BY n_orders)) / count(*) OVER ()) AS INTEGER) AS frequency_score,
       CAST(ceil(5 * (count(*) OVER (ORDER BY round(total, 2) NULLS FIRST)) / count(*) OVER ()) AS INTEGER) AS value_score
FROM customers
