-- top_search_terms_daily: DuckDB statement of the same result, used as a test oracle.
WITH searches AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, json_extract_string(event_details, '$.query') AS query
    FROM website_activity
    WHERE json_valid(event_details) AND json_type(event_details) = 'OBJECT'
      AND json_extract_string(event_details, '$.event') = 'search'
      AND json_type(event_details, '$.query') = 'VARCHAR'
),
terms AS (
    SELECT CAST(event_timestamp AS DATE) AS event_day,
           trim(regexp_replace(lower(query), '\s+', ' ', 'g')) AS term
    FROM searches
),
counts AS (SELECT event_day, term, count(*) AS n_searches FROM terms WHERE term <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY n_searches DESC, term) AS rk FROM counts)
SELECT event_day, CAST(rk AS INTEGER) AS rank, term, n_searches FROM ranked WHERE rk <= 5
