-- hourly_event_volume: DuckDB statement of the same result, used as a test oracle.
SELECT date_trunc('hour', event_timestamp) AS event_hour, count(*) AS n_rows,
       count(DISTINCT event_id) AS n_event_ids, count(DISTINCT session_id) AS n_sessions
FROM website_activity GROUP BY 1
