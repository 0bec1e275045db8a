-- customers_without_active_preference: DuckDB statement of the same result, used as a test oracle.
WITH one AS (
    SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
           any_value(email) AS email
    FROM customer_data GROUP BY customer_id
)
SELECT o.customer_id, o.first_name, o.last_name, o.email,
       (SELECT count(*) FROM customer_survey s WHERE s.customer_id = o.customer_id) AS n_answers
FROM one o
WHERE o.customer_id NOT IN (SELECT customer_id FROM customer_survey WHERE is_active)
