-- recipe_daily_views: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
)
SELECT CAST(e.event_timestamp AS DATE) AS event_day, e.recipe_id, any_value(r.recipe_name) AS recipe_name,
       count(*) AS n_views, count(DISTINCT e.session_id) AS n_sessions
FROM events e LEFT JOIN recipe r ON r.recipe_id = e.recipe_id
WHERE e.event_type = 'view_recipe' AND e.recipe_id IS NOT NULL
GROUP BY 1, 2
