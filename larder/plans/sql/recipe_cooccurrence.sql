-- recipe_cooccurrence: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
seen AS (
    SELECT DISTINCT session_id, recipe_id FROM events
    WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL
)
SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS n_sessions
FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.recipe_id < b.recipe_id
GROUP BY 1, 2 HAVING count(*) >= 5
