-- recipe_similar_recipes: DuckDB statement of the same result, used as a test oracle.
WITH events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END AS event_type,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM website_activity
),
seen AS (
    SELECT DISTINCT e.session_id, e.recipe_id FROM events e
    WHERE e.event_type = 'view_recipe' AND e.recipe_id IS NOT NULL AND e.session_id IS NOT NULL
      AND e.recipe_id IN (SELECT recipe_id FROM recipe)
),
support AS (
    SELECT recipe_id, count(*) AS n FROM seen GROUP BY recipe_id
),
pairs AS (
    SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS n_shared
    FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.recipe_id <> b.recipe_id
    GROUP BY 1, 2
),
rooted AS (
    SELECT p.recipe_a, p.recipe_b, p.n_shared, sqrt(CAST(sa.n AS DOUBLE) * sb.n) AS root
    FROM pairs p JOIN support sa ON sa.recipe_id = p.recipe_a JOIN support sb ON sb.recipe_id = p.recipe_b
),
scored AS (
    SELECT *, n_shared / root AS cosine,
           (n_shared * (n_shared / root) + 5 * (root / (SELECT count(DISTINCT session_id) FROM seen)))
           / (n_shared + 5) AS score
    FROM rooted
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recipe_a ORDER BY round(score, 9) DESC, n_shared DESC, recipe_b) AS rk
    FROM scored
)
SELECT r.recipe_a AS recipe_id, CAST(r.rk AS INTEGER) AS rank, r.recipe_b AS similar_recipe_id,
       c.recipe_name AS similar_recipe_name, r.n_shared AS n_shared_sessions, r.cosine, r.score
FROM ranked r LEFT JOIN recipe c ON c.recipe_id = r.recipe_b
WHERE r.rk <= 10
