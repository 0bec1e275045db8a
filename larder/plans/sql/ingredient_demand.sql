-- ingredient_demand: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
ingredients AS (
    SELECT DISTINCT recipe_id, lower(trim(i)) AS ingredient
    FROM (SELECT recipe_id, unnest(ingredients) AS i FROM recipe)
    WHERE i IS NOT NULL AND lower(trim(i)) <> ''
)
SELECT CAST(date_trunc('week', CAST(e.event_timestamp AS DATE)) AS DATE) AS week_start, i.ingredient,
       count(*) AS n_carts, count(DISTINCT e.recipe_id) AS n_recipes
FROM events e JOIN ingredients i ON i.recipe_id = e.recipe_id
WHERE e.event_type = 'add_to_cart'
GROUP BY 1, 2
