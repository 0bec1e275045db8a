-- recipe_catalog_audit: DuckDB statement of the same result, used as a test oracle.
WITH checks AS (
    SELECT recipe_id, list_filter([
        CASE WHEN recipe_name IS NULL OR trim(recipe_name) = '' THEN 'name_missing' END,
        CASE WHEN recipe_name <> trim(recipe_name) THEN 'name_untidy' END,
        CASE WHEN length(recipe_name) > 200 THEN 'name_long' END,
        CASE WHEN minutes IS NULL THEN 'minutes_missing' END,
        CASE WHEN minutes = 0 OR minutes > 1440 THEN 'minutes_implausible' END,
        CASE WHEN ingredients IS NULL OR len(ingredients) = 0 THEN 'no_ingredients' END,
        CASE WHEN len(list_distinct(ingredients)) < len(ingredients) THEN 'repeated_ingredient' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM recipe
)
SELECT recipe_id, issues FROM checks WHERE len(issues) > 0
