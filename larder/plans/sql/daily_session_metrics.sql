-- daily_session_metrics: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
sessions AS (
    SELECT session_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS n_events,
           count(*) FILTER (WHERE event_type = 'search') AS n_searches,
           count(*) FILTER (WHERE event_type = 'view_recipe') AS n_views
    FROM events GROUP BY session_id
),
session_stats AS (
    SELECT session_id, start_ts, end_ts, CAST(floor(epoch_us(end_ts) / 1000000) AS BIGINT) - CAST(floor(epoch_us(start_ts) / 1000000) AS BIGINT) AS length_sec,
           n_events, n_searches, n_views,
           CAST(CASE WHEN n_views > 0 THEN round(n_searches / n_views) END AS BIGINT) AS searches_per_view
    FROM sessions
)
SELECT CAST(start_ts AS DATE) AS event_day, count(session_id) AS total_sessions,
       CAST(round(avg(length_sec)) AS BIGINT) AS avg_session_length_sec,
       max(searches_per_view) AS max_searches_per_view
FROM session_stats GROUP BY 1
