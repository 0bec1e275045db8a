-- weekly_top_recipes: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
counts AS (
    SELECT CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start, recipe_id, count(*) AS n_views
    FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_views DESC, recipe_id) AS rk FROM counts)
SELECT week_start, CAST(rk AS INTEGER) AS rank, recipe_id, n_views FROM ranked WHERE rk <= 3
