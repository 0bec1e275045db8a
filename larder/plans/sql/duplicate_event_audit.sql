-- duplicate_event_audit: DuckDB statement of the same result, used as a test oracle.
WITH rows AS (
    SELECT event_id, session_id, event_timestamp, event_details, received_at, count(*) AS copies
    FROM website_activity GROUP BY ALL
)
SELECT event_id, sum(copies) AS n_rows, sum(copies) - count(*) AS n_exact_copies,
       count(DISTINCT event_timestamp) AS n_timestamps, count(DISTINCT event_details) AS n_details,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM rows GROUP BY event_id HAVING sum(copies) >= 2
