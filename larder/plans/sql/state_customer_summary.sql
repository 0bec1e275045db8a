-- state_customer_summary: DuckDB statement of the same result, used as a test oracle.
WITH keys AS (
    SELECT DISTINCT upper(trim(city_name)) AS k_city, upper(state_abbr) AS k_state FROM us_cities
)
SELECT upper(trim(a.customer_state)) AS state, count(*) AS n_addresses, count(DISTINCT a.customer_id) AS n_customers,
       count(k.k_city) AS n_located
FROM customer_address a
LEFT JOIN keys k ON upper(trim(a.customer_city)) = k.k_city AND upper(trim(a.customer_state)) = k.k_state
GROUP BY 1
