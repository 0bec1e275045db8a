-- session_exit_recipes: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
last_event AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, event_id DESC,
                                     event_type DESC NULLS LAST, recipe_id DESC NULLS LAST) AS rk
        FROM events WHERE session_id IS NOT NULL
    ) WHERE rk = 1
),
exits AS (
    SELECT recipe_id, count(*) AS n FROM last_event
    WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY recipe_id
),
viewers AS (
    SELECT recipe_id, count(DISTINCT session_id) AS n FROM events
    WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL GROUP BY recipe_id
)
SELECT v.recipe_id, r.recipe_name, v.n AS viewing_sessions, coalesce(e.n, 0) AS exit_sessions,
       coalesce(e.n, 0) / v.n AS exit_share
FROM viewers v LEFT JOIN exits e ON e.recipe_id = v.recipe_id LEFT JOIN recipe r ON r.recipe_id = v.recipe_id
