-- late_event_audit: DuckDB statement of the same result, used as a test oracle.
WITH lag AS (
    SELECT CAST(event_timestamp AS DATE) AS event_day, epoch_us(received_at) - epoch_us(event_timestamp) AS lag
    FROM website_activity
)
SELECT event_day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600000000) AS n_late,
       count(*) FILTER (WHERE lag > 86400000000) AS n_over_day, max(lag) / 1000000.0 AS max_lag_sec,
       count(*) FILTER (WHERE lag < 0) AS n_negative
FROM lag GROUP BY 1
