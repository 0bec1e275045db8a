-- unknown_recipe_references: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
)
SELECT recipe_id, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM events
WHERE recipe_id IS NOT NULL AND recipe_id NOT IN (SELECT recipe_id FROM recipe WHERE recipe_id IS NOT NULL)
GROUP BY recipe_id
