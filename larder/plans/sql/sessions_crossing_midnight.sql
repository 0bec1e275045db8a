-- sessions_crossing_midnight: DuckDB statement of the same result, used as a test oracle.
WITH per AS (
    SELECT session_id, min(event_timestamp) AS s, max(event_timestamp) AS e
    FROM website_activity WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(s AS DATE) AS event_day, count(*) AS n_sessions,
       count(*) FILTER (WHERE CAST(e AS DATE) > CAST(s AS DATE)) AS n_crossing,
       CAST(max(CAST(e AS DATE) - CAST(s AS DATE)) AS INTEGER) AS max_days_spanned
FROM per GROUP BY 1
