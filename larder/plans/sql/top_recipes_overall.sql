-- top_recipes_overall: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
counts AS (
    SELECT e.recipe_id, any_value(r.recipe_name) AS recipe_name, count(*) AS n_views
    FROM events e JOIN recipe r ON r.recipe_id = e.recipe_id
    WHERE e.event_type = 'view_recipe'
    GROUP BY e.recipe_id
)
SELECT CAST(row_number() OVER (ORDER BY n_views DESC, recipe_id) AS INTEGER) AS rank, recipe_id, recipe_name, n_views
FROM counts ORDER BY n_views DESC, recipe_id LIMIT 10
