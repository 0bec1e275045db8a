-- device_mix_daily: DuckDB statement of the same result, used as a test oracle.
WITH ev AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.device') END AS device
    FROM website_activity
),
counts AS (SELECT CAST(event_timestamp AS DATE) AS event_day, device, count(*) AS n_events FROM ev GROUP BY 1, 2)
SELECT event_day, device, n_events, n_events / sum(n_events) OVER (PARTITION BY event_day) AS share FROM counts
