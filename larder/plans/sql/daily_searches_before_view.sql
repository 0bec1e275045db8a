-- daily_searches_before_view: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
first_view AS (
    SELECT session_id, min(event_timestamp) AS fv FROM events
    WHERE session_id IS NOT NULL AND event_type = 'view_recipe' GROUP BY session_id
),
per_session AS (
    SELECT f.session_id, f.fv,
           (SELECT count(*) FROM events e WHERE e.session_id = f.session_id AND e.event_type = 'search'
                                            AND e.event_timestamp < f.fv) AS n_before
    FROM first_view f
)
SELECT CAST(fv AS DATE) AS event_day, count(*) AS n_sessions, avg(n_before) AS avg_searches_before_view,
       max(n_before) AS max_searches_before_view
FROM per_session GROUP BY 1
