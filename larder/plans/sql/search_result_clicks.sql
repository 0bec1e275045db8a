-- search_result_clicks: DuckDB statement of the same result, used as a test oracle.
WITH details AS (
    SELECT event_id, session_id, event_timestamp, event_details AS d, json_extract_string(event_details, '$.event') AS event
    FROM website_activity
    WHERE session_id IS NOT NULL AND json_valid(event_details) AND json_type(event_details) = 'OBJECT'
),
steps AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, 0 AS kind,
           trim(regexp_replace(lower(json_extract_string(d, '$.query')), '\s+', ' ', 'g')) AS text
    FROM details WHERE event = 'search' AND json_type(d, '$.query') = 'VARCHAR'
    UNION ALL
    SELECT DISTINCT event_id, session_id, event_timestamp, 1, json_extract_string(d, '$.recipe_id')
    FROM details WHERE event = 'view_recipe' AND json_extract_string(d, '$.recipe_id') IS NOT NULL
),
followed AS (
    SELECT kind, text, lead(CASE WHEN kind = 1 THEN text END) OVER (
        PARTITION BY session_id ORDER BY event_timestamp, event_id, kind, text) AS recipe_id
    FROM steps WHERE text <> '' OR kind = 1
)
SELECT text AS term, recipe_id, count(*) AS n_searches FROM followed WHERE kind = 0 GROUP BY ALL
