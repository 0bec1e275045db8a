-- session_length_histogram: DuckDB statement of the same result, used as a test oracle.
WITH per AS (
    SELECT session_id, min(event_timestamp) AS s, max(event_timestamp) AS e
    FROM website_activity WHERE session_id IS NOT NULL GROUP BY session_id
),
len AS (SELECT CAST(s AS DATE) AS event_day, CAST(floor(epoch_us(e) / 1000000) AS BIGINT) - CAST(floor(epoch_us(s) / 1000000) AS BIGINT) AS l FROM per)
SELECT event_day,
       CASE WHEN l = 0 THEN '0' WHEN l < 60 THEN '1-59' WHEN l < 600 THEN '60-599'
            WHEN l < 3600 THEN '600-3599' ELSE '3600+' END AS band,
       count(*) AS n_sessions
FROM len GROUP BY 1, 2
