WITH {{star}},
customer_months AS (
    SELECT DISTINCT s.customer_key, d.year * 12 + d.month - 1 AS m
    FROM sales s JOIN dim_date d ON d.date_key = s.date_key
),
firsts AS (
    SELECT customer_key, min(m) AS f FROM customer_months GROUP BY customer_key
),
counts AS (
    SELECT f, m, count(*) AS customers
    FROM customer_months JOIN firsts USING (customer_key)
    GROUP BY f, m
),
sized AS (
    SELECT f, m, customers, max(CASE WHEN m = f THEN customers END) OVER (PARTITION BY f) AS cohort_size
    FROM counts
)
SELECT CAST(f // 12 AS INTEGER) AS cohort_year, CAST(f % 12 + 1 AS INTEGER) AS cohort_month,
    CAST(m - f AS INTEGER) AS months_since_first, CAST(customers AS BIGINT) AS customers,
    CAST(cohort_size AS BIGINT) AS cohort_size,
    CAST(((customers * 20000 + cohort_size) // (2 * cohort_size)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM sized
