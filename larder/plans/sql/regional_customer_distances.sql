-- regional_customer_distances: DuckDB statement of the same result, used as a test oracle.
WITH chicago AS (SELECT lat AS c_lat, long AS c_long FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'),
gary AS (SELECT lat AS g_lat, long AS g_long FROM us_cities WHERE city_name = 'GARY' AND state_abbr = 'IN'),
prefs AS (SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY customer_id)
SELECT c.first_name || ' ' || c.last_name AS customer_name, a.customer_city, a.customer_state, p.food_pref_count,
       CAST(round((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(ch.c_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ch.c_lat)) * pow(sin((radians(ch.c_long) - radians(u.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(ch.c_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ch.c_lat)) * pow(sin((radians(ch.c_long) - radians(u.long)) / 2), 2) END))) / 1609) AS INTEGER) AS chicago_distance_miles,
       CAST(round((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(ga.g_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ga.g_lat)) * pow(sin((radians(ga.g_long) - radians(u.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(ga.g_lat) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(ga.g_lat)) * pow(sin((radians(ga.g_long) - radians(u.long)) / 2), 2) END))) / 1609) AS INTEGER) AS gary_distance_miles
FROM customer_address a
JOIN customer_data c ON a.customer_id = c.customer_id
JOIN us_cities u ON upper(trim(a.customer_state)) = upper(trim(u.state_abbr))
                AND lower(trim(a.customer_city)) = lower(trim(u.city_name))
JOIN prefs p ON p.customer_id = a.customer_id
CROSS JOIN chicago ch CROSS JOIN gary ga
WHERE ((lower(trim(u.city_name)) LIKE '%concord%' OR lower(trim(u.city_name)) LIKE '%georgetown%'
        OR lower(trim(u.city_name)) LIKE '%ashland%') AND a.customer_state = 'KY')
   OR (a.customer_state = 'CA' AND (lower(trim(u.city_name)) LIKE '%oakland%'
        OR lower(trim(u.city_name)) LIKE '%pleasant hill%'))
   OR (a.customer_state = 'TX' AND lower(trim(u.city_name)) LIKE '%arlington%')
   OR lower(trim(u.city_name)) LIKE '%brownsville%'
