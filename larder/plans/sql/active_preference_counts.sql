-- active_preference_counts: DuckDB statement of the same result, used as a test oracle.
SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY customer_id
