-- menu_mailing: DuckDB statement of the same result, used as a test oracle.
WITH views AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, json_extract_string(event_details, '$.recipe_id') AS recipe_id
    FROM website_activity
    WHERE json_valid(event_details) AND json_extract_string(event_details, '$.event') = 'view_recipe'
),
popular AS (SELECT recipe_id, count(*) AS n_views FROM views GROUP BY recipe_id),
lookup AS (SELECT DISTINCT upper(trim(city_name)) AS city, upper(state_abbr) AS state FROM us_cities),
located AS (
    SELECT DISTINCT customer_id FROM customer_address
    JOIN lookup ON upper(trim(customer_city)) = city AND upper(trim(customer_state)) = state
),
held AS (
    SELECT DISTINCT customer_id, lower(trim(preference)) AS preference
    FROM customer_survey WHERE is_active AND trim(preference) <> ''
),
people AS (
    SELECT DISTINCT customer_id, lower(trim(email)) AS email
    FROM customer_data JOIN located USING (customer_id) WHERE trim(email) <> ''
),
tags AS (SELECT DISTINCT recipe_id, lower(trim(tag)) AS preference FROM (SELECT recipe_id, unnest(tags) AS tag FROM recipe)),
seen AS (SELECT DISTINCT customer_id, recipe_id FROM session_login JOIN views USING (session_id)),
matches AS (
    SELECT customer_id, email, recipe_id, count(*) AS n_matches
    FROM people JOIN held USING (customer_id) JOIN tags USING (preference) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n_matches DESC, coalesce(n_views, 0) DESC, recipe_id) AS rank
    FROM matches ANTI JOIN seen USING (customer_id, recipe_id) LEFT JOIN popular USING (recipe_id)
)
SELECT customer_id, email, CAST(rank AS INTEGER) AS rank, recipe_id, recipe_name, n_matches
FROM ranked JOIN recipe USING (recipe_id) WHERE rank <= 3
