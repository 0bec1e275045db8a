-- preference_by_state: DuckDB statement of the same result, used as a test oracle.
WITH prefs AS (
    SELECT DISTINCT customer_id, lower(trim(preference)) AS preference
    FROM customer_survey WHERE is_active AND preference IS NOT NULL
),
states AS (
    SELECT DISTINCT customer_id, upper(trim(customer_state)) AS state
    FROM customer_address WHERE customer_state IS NOT NULL
)
SELECT s.state, p.preference, count(DISTINCT p.customer_id) AS n_customers
FROM prefs p JOIN states s USING (customer_id) GROUP BY 1, 2
