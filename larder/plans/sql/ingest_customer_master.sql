-- ingest_customer_master: DuckDB statement of the same result, used as a test oracle.
WITH one AS (
    SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
           any_value(email) AS email
    FROM customer_data GROUP BY customer_id
),
tidy AS (
    SELECT customer_id,
           nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
           nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
           nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM one
)
SELECT customer_id, first_name, last_name, email,
       CASE WHEN email IS NOT NULL THEN regexp_full_match(email, '[^@]+@[^@]*\.[^@]*') END AS email_valid
FROM tidy
