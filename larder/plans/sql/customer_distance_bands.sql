-- customer_distance_bands: DuckDB statement of the same result, used as a test oracle.
WITH lookup_ranked AS (
    SELECT city_name, state_abbr, lat, long,
           row_number() OVER (PARTITION BY city_name, state_abbr ORDER BY lat NULLS LAST, long NULLS LAST) AS rn
    FROM us_cities
),
lookup AS (
    SELECT upper(trim(city_name)) AS city_name, upper(state_abbr) AS state_name, lat, long
    FROM lookup_ranked WHERE rn = 1
),
customers AS (
    SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
           any_value(email) AS email
    FROM customer_data GROUP BY customer_id
),
locations AS (
    SELECT a.customer_id, l.lat, l.long
    FROM customer_address a
    JOIN lookup l ON upper(trim(a.customer_city)) = l.city_name AND upper(trim(a.customer_state)) = l.state_name
    WHERE a.customer_id IN (SELECT customer_id FROM customers)
),
suppliers AS (
    SELECT s.supplier_id, s.supplier_name, l.lat, l.long
    FROM supplier_info s
    LEFT JOIN lookup l ON upper(s.supplier_city) = l.city_name AND upper(s.supplier_state) = l.state_name
),
pairs AS (
    SELECT c.customer_id, s.supplier_id, min((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(c.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(c.long)) / 2), 2) END)))) AS d
    FROM locations c CROSS JOIN suppliers s
    GROUP BY c.customer_id, s.supplier_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(d, 3) NULLS LAST, supplier_id) AS rk
    FROM pairs
),
best AS (SELECT customer_id, d / 1000 AS km FROM ranked WHERE rk = 1)
SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 10 THEN '0-10' WHEN km < 50 THEN '10-50'
            WHEN km < 100 THEN '50-100' WHEN km < 500 THEN '100-500' ELSE '500+' END AS band,
       count(*) AS n_customers
FROM best GROUP BY 1
