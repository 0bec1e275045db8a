-- ingest_website_activity: DuckDB statement of the same result, used as a test oracle.
WITH ok AS (
    SELECT event_id, session_id, event_timestamp,
           json_extract_string(event_details, '$.event') AS event_type,
           json_extract_string(event_details, '$.recipe_id') AS recipe_id, received_at
    FROM website_activity
    WHERE json_valid(event_details) AND json_type(event_details) = 'OBJECT'
)
SELECT event_id, session_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_day, event_type, recipe_id,
       min(received_at) AS first_received_at
FROM ok GROUP BY event_id, session_id, event_timestamp, event_type, recipe_id
