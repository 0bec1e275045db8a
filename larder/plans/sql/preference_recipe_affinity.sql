-- preference_recipe_affinity: DuckDB statement of the same result, used as a test oracle.
WITH views AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, json_extract_string(event_details, '$.recipe_id') AS recipe_id
    FROM website_activity
    WHERE json_valid(event_details) AND json_extract_string(event_details, '$.event') = 'view_recipe'
      AND json_extract_string(event_details, '$.recipe_id') IS NOT NULL
),
held AS (
    SELECT DISTINCT customer_id, lower(trim(preference)) AS preference
    FROM customer_survey WHERE is_active AND trim(preference) <> ''
),
tied AS (SELECT DISTINCT session_id, preference FROM session_login JOIN held USING (customer_id)),
counts AS (
    SELECT preference, recipe_id, count(*) AS n_views, count(DISTINCT session_id) AS n_sessions
    FROM views JOIN tied USING (session_id) GROUP BY ALL
)
SELECT preference, row_number() OVER (PARTITION BY preference ORDER BY n_views DESC, recipe_id) AS view_rank,
       recipe_id, recipe_name, n_views, n_sessions
FROM counts LEFT JOIN recipe USING (recipe_id)
