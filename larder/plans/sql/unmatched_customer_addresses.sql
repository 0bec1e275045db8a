-- unmatched_customer_addresses: DuckDB statement of the same result, used as a test oracle.
WITH keys AS (
    SELECT upper(trim(city_name)) AS k_city, upper(state_abbr) AS k_state,
           bool_or(lat IS NOT NULL AND long IS NOT NULL) AS has_point
    FROM us_cities GROUP BY 1, 2
)
SELECT a.address_id, a.customer_id, a.customer_city, a.customer_state,
       CASE WHEN a.customer_city IS NULL OR trim(a.customer_city) = '' OR a.customer_state IS NULL
                 OR trim(a.customer_state) = '' THEN 'missing'
            WHEN k.has_point IS NULL THEN 'unknown_place'
            ELSE 'no_coordinates' END AS reason
FROM customer_address a
LEFT JOIN keys k ON upper(trim(a.customer_city)) = k.k_city AND upper(trim(a.customer_state)) = k.k_state
WHERE NOT coalesce(k.has_point, false)
   OR a.customer_city IS NULL OR trim(a.customer_city) = '' OR a.customer_state IS NULL OR trim(a.customer_state) = ''
