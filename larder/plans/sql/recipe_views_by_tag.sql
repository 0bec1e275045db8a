-- recipe_views_by_tag: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
tags AS (
    SELECT DISTINCT recipe_id, lower(trim(t)) AS tag
    FROM (SELECT recipe_id, unnest(tags) AS t FROM recipe)
    WHERE t IS NOT NULL AND lower(trim(t)) <> ''
)
SELECT CAST(e.event_timestamp AS DATE) AS event_day, t.tag, count(*) AS n_views, count(DISTINCT e.recipe_id) AS n_recipes
FROM events e JOIN tags t ON t.recipe_id = e.recipe_id
WHERE e.event_type = 'view_recipe'
GROUP BY 1, 2
