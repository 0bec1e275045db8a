-- bot_sessions: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
)
SELECT session_id, count(*) AS n_events, count(DISTINCT CAST(event_timestamp AS DATE)) AS n_days,
       min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
       count(*) FILTER (WHERE event_type = 'search') / count(*) AS search_share
FROM events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) >= 1000
