-- customer_retention: DuckDB statement of the same result, used as a test oracle.
WITH weeks AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', login_at) AS DATE) AS week
    FROM session_login WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS n_customers, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
