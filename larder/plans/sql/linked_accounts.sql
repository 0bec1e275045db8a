-- linked_accounts: DuckDB statement of the same result, used as a test oracle.
WITH RECURSIVE known AS (SELECT DISTINCT customer_id FROM customer_data),
shared AS (
    SELECT DISTINCT customer_id, 'email ' || lower(trim(email)) AS what FROM customer_data WHERE trim(email) <> ''
    UNION ALL
    SELECT DISTINCT customer_id, 'session ' || session_id FROM session_login SEMI JOIN known USING (customer_id)
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM shared a JOIN shared b USING (what)),
reached AS (
    SELECT customer_id, customer_id AS other FROM known
    UNION
    SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
