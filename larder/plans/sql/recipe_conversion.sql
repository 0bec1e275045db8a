-- recipe_conversion: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
ev AS (SELECT * FROM events WHERE recipe_id IN (SELECT recipe_id FROM recipe)),
viewers AS (
    SELECT recipe_id, session_id, bool_or(event_type = 'view_recipe') AS v, bool_or(event_type = 'add_to_cart') AS c
    FROM ev WHERE session_id IS NOT NULL GROUP BY 1, 2
),
rates AS (
    SELECT recipe_id, count(*) FILTER (WHERE v) AS nv, count(*) FILTER (WHERE v AND c) AS nvc
    FROM viewers GROUP BY 1
)
SELECT e.recipe_id, count(*) FILTER (WHERE event_type = 'view_recipe') AS n_views,
       count(*) FILTER (WHERE event_type = 'save_recipe') AS n_saves,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_carts,
       CASE WHEN any_value(r.nv) > 0 THEN any_value(r.nvc) / any_value(r.nv) END AS cart_rate
FROM ev e LEFT JOIN rates r USING (recipe_id)
GROUP BY e.recipe_id
