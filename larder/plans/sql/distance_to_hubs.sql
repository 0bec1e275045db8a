-- distance_to_hubs: DuckDB statement of the same result, used as a test oracle.
WITH chicago AS (SELECT lat AS c_lat, long AS c_long FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'),
gary AS (SELECT lat AS g_lat, long AS g_long FROM us_cities WHERE city_name = 'GARY' AND state_abbr = 'IN')
SELECT a.address_id, a.customer_id, u.lat, u.long,
       CAST(round((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(ch.c_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ch.c_lat)) * pow(sin((radians(ch.c_long) - radians(u.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(ch.c_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ch.c_lat)) * pow(sin((radians(ch.c_long) - radians(u.long)) / 2), 2) END))) / 1609) AS INTEGER) AS chicago_distance_miles,
       CAST(round((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(ga.g_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ga.g_lat)) * pow(sin((radians(ga.g_long) - radians(u.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(ga.g_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ga.g_lat)) * pow(sin((radians(ga.g_long) - radians(u.long)) / 2), 2) END))) / 1609) AS INTEGER) AS gary_distance_miles
FROM customer_address a
JOIN us_cities u ON lower(trim(u.city_name)) = lower(trim(a.customer_city))
                AND upper(trim(u.state_abbr)) = upper(trim(a.customer_state))
CROSS JOIN chicago ch CROSS JOIN gary ga
