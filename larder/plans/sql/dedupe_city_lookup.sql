-- dedupe_city_lookup: DuckDB statement of the same result, used as a test oracle.
WITH lookup_ranked AS (
    SELECT city_name, state_abbr, lat, long,
           row_number() OVER (PARTITION BY city_name, state_abbr ORDER BY lat NULLS LAST, long NULLS LAST) AS rn
    FROM us_cities
),
lookup AS (
    SELECT upper(trim(city_name)) AS city_name, upper(state_abbr) AS state_name, lat, long
    FROM lookup_ranked WHERE rn = 1
)
SELECT city_name, state_name, lat, long FROM lookup
