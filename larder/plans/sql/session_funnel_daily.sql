-- session_funnel_daily: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
per AS (
    SELECT session_id, min(event_timestamp) AS s,
           bool_or(event_type = 'search') AS sr, bool_or(event_type = 'view_recipe') AS v,
           bool_or(event_type = 'save_recipe') AS sv, bool_or(event_type = 'add_to_cart') AS c
    FROM events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(s AS DATE) AS event_day, count(*) AS n_sessions,
       count(*) FILTER (WHERE sr) AS n_search, count(*) FILTER (WHERE v) AS n_view,
       count(*) FILTER (WHERE sv) AS n_save, count(*) FILTER (WHERE c) AS n_cart,
       count(*) FILTER (WHERE v AND c) AS n_view_and_cart
FROM per GROUP BY 1
