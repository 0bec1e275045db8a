-- nearest_supplier_by_address: DuckDB statement of the same result, used as a test oracle.
WITH lookup_ranked AS (
    SELECT city_name, state_abbr, lat, long,
           row_number() OVER (PARTITION BY city_name, state_abbr ORDER BY lat NULLS LAST, long NULLS LAST) AS rn
    FROM us_cities
),
lookup AS (
    SELECT upper(trim(city_name)) AS city_name, upper(state_abbr) AS state_name, lat, long
    FROM lookup_ranked WHERE rn = 1
),
suppliers AS (
    SELECT s.supplier_id, l.lat, l.long
    FROM supplier_info s
    LEFT JOIN lookup l ON upper(s.supplier_city) = l.city_name AND upper(s.supplier_state) = l.state_name
),
locations AS (
    SELECT a.address_id, a.customer_id, l.lat, l.long
    FROM customer_address a
    JOIN lookup l ON upper(trim(a.customer_city)) = l.city_name AND upper(trim(a.customer_state)) = l.state_name
),
pairs AS (
    SELECT c.address_id, c.customer_id, s.supplier_id, (2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(c.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.long) - radians(c.long)) / 2), 2) END))) AS d
    FROM locations c CROSS JOIN suppliers s
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY round(d, 3) NULLS LAST, supplier_id) AS rk
    FROM pairs
)
SELECT address_id, customer_id, supplier_id, d / 1000 AS distance_in_km FROM ranked WHERE rk = 1
