-- customers_within_radius: DuckDB statement of the same result, used as a test oracle.
WITH lookup_ranked AS (
    SELECT city_name, state_abbr, lat, long,
           row_number() OVER (PARTITION BY city_name, state_abbr ORDER BY lat NULLS LAST, long NULLS LAST) AS rn
    FROM us_cities
),
lookup AS (
    SELECT upper(trim(city_name)) AS city_name, upper(state_abbr) AS state_name, lat, long
    FROM lookup_ranked WHERE rn = 1
),
hub AS (SELECT lat AS h_lat, long AS h_long FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'),
located AS (
    SELECT a.customer_id, l.lat, l.long
    FROM customer_address a
    JOIN lookup l ON upper(trim(a.customer_city)) = l.city_name AND upper(trim(a.customer_state)) = l.state_name
),
d AS (SELECT customer_id, (2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(h_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(h_lat)) * pow(sin((radians(h_long) - radians(long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(h_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(h_lat)) * pow(sin((radians(h_long) - radians(long)) / 2), 2) END))) / 1609 AS miles FROM located CROSS JOIN hub)
SELECT customer_id, min(miles) AS distance_miles FROM d WHERE miles <= 50 GROUP BY customer_id
