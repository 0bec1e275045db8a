-- preference_popularity: DuckDB statement of the same result, used as a test oracle.
SELECT lower(trim(preference)) AS preference, count(DISTINCT customer_id) AS n_customers, count(*) AS n_answers,
       max(answered_at) AS last_answered_at
FROM customer_survey WHERE is_active AND preference IS NOT NULL GROUP BY 1
