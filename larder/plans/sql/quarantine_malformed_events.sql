-- quarantine_malformed_events: DuckDB statement of the same result, used as a test oracle.
SELECT event_id, session_id, event_timestamp, event_details, received_at,
       CASE WHEN trim(event_details, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
            WHEN NOT json_valid(event_details) THEN 'invalid_json'
            ELSE 'not_object' END AS reason
FROM website_activity
WHERE NOT json_valid(event_details) OR json_type(event_details) <> 'OBJECT'
