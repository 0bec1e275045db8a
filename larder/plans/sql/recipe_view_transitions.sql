-- recipe_view_transitions: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
views AS (
    SELECT session_id, recipe_id,
           lag(recipe_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, recipe_id) AS prev
    FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL
)
SELECT prev AS from_recipe, recipe_id AS to_recipe, count(*) AS n_transitions, count(DISTINCT session_id) AS n_sessions
FROM views WHERE prev IS NOT NULL GROUP BY 1, 2
