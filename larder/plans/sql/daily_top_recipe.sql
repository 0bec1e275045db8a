-- daily_top_recipe: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
fav_counts AS (
    SELECT CAST(event_timestamp AS DATE) AS event_day, recipe_id, count(*) AS total_views
    FROM events WHERE recipe_id IS NOT NULL GROUP BY 1, 2
),
favorite AS (
    SELECT event_day, recipe_id, total_views FROM (
        SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY total_views DESC, recipe_id) AS rk
        FROM fav_counts) WHERE rk = 1
)
SELECT * FROM favorite
