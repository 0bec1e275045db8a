-- clickstream_nightly_build: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
sessions AS (
    SELECT session_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS n_events,
           count(*) FILTER (WHERE event_type = 'search') AS n_searches,
           count(*) FILTER (WHERE event_type = 'view_recipe') AS n_views
    FROM events GROUP BY session_id
),
session_stats AS (
    SELECT session_id, start_ts, end_ts, CAST(floor(epoch_us(end_ts) / 1000000) AS BIGINT) - CAST(floor(epoch_us(start_ts) / 1000000) AS BIGINT) AS length_sec,
           n_events, n_searches, n_views,
           CAST(CASE WHEN n_views > 0 THEN round(n_searches / n_views) END AS BIGINT) AS searches_per_view
    FROM sessions
),
fav_counts AS (
    SELECT CAST(event_timestamp AS DATE) AS event_day, recipe_id, count(*) AS total_views
    FROM events WHERE recipe_id IS NOT NULL GROUP BY 1, 2
),
favorite AS (
    SELECT event_day, recipe_id, total_views FROM (
        SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY total_views DESC, recipe_id) AS rk
        FROM fav_counts) WHERE rk = 1
),
metrics AS (
    SELECT CAST(start_ts AS DATE) AS event_day, count(session_id) AS total_sessions,
           CAST(round(avg(length_sec)) AS BIGINT) AS avg_session_length_sec,
           max(searches_per_view) AS avg_searches_per_recipe_view
    FROM session_stats GROUP BY 1
),
report AS (SELECT m.event_day FROM metrics m JOIN favorite f USING (event_day) JOIN recipe r ON r.recipe_id = f.recipe_id),
raw AS (
    SELECT *, CAST(event_timestamp AS DATE) AS event_day,
           CASE WHEN json_valid(event_details) THEN json_type(event_details) = 'OBJECT' ELSE false END AS good
    FROM website_activity
),
clean AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, event_day,
           CASE WHEN good THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN good THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM raw WHERE good
),
days AS (SELECT event_day, count(*) AS n_rows, count(*) FILTER (WHERE NOT good) AS n_malformed FROM raw GROUP BY event_day),
built AS (SELECT event_day, count(*) AS n_events FROM clean GROUP BY event_day),
begun AS (SELECT CAST(start_ts AS DATE) AS event_day, count(session_id) AS n_sessions FROM sessions GROUP BY 1)
SELECT event_day, n_rows, n_malformed, coalesce(n_events, 0) AS n_events,
       n_rows - n_malformed - coalesce(n_events, 0) AS n_repeats, coalesce(n_sessions, 0) AS n_sessions,
       event_day IN (SELECT event_day FROM report) AS in_report
FROM days LEFT JOIN built USING (event_day) LEFT JOIN begun USING (event_day)
