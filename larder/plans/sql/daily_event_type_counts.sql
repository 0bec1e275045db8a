-- daily_event_type_counts: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
)
SELECT CAST(event_timestamp AS DATE) AS event_day, event_type, count(*) AS n_events,
       count(DISTINCT session_id) AS n_sessions
FROM events GROUP BY 1, 2
