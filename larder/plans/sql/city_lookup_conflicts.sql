-- city_lookup_conflicts: DuckDB statement of the same result, used as a test oracle.
WITH keyed AS (
    SELECT upper(trim(city_name)) AS city_name, upper(trim(state_abbr)) AS state_name,
           city_name AS raw_city, state_abbr AS raw_state, lat, long
    FROM us_cities
),
points AS (SELECT DISTINCT city_name, state_name, lat, long FROM keyed WHERE lat IS NOT NULL AND long IS NOT NULL),
offsets AS (
    SELECT p.city_name, p.state_name, count(DISTINCT (p.lat, p.long)) AS n_points,
           max((2 * 6371000.0 * asin(sqrt(CASE WHEN pow(sin((radians(q.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin((radians(q.long) - radians(p.long)) / 2), 2) > 1 THEN 1 ELSE pow(sin((radians(q.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin((radians(q.long) - radians(p.long)) / 2), 2) END)))) / 1000 AS max_offset_km
    FROM points p JOIN points q ON p.city_name = q.city_name AND p.state_name = q.state_name
    GROUP BY p.city_name, p.state_name
)
SELECT k.city_name, k.state_name, count(*) AS n_rows, o.n_points,
       count(DISTINCT (k.raw_city, k.raw_state)) AS n_spellings, o.max_offset_km
FROM keyed k JOIN offsets o ON k.city_name = o.city_name AND k.state_name = o.state_name
WHERE o.n_points >= 2
GROUP BY k.city_name, k.state_name, o.n_points, o.max_offset_km
