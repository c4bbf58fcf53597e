WITH {{star}},
days AS (
    SELECT DISTINCT s.customer_key, d.full_date
    FROM sales s JOIN dim_date d ON d.date_key = s.date_key
),
gaps AS (
    SELECT customer_key,
        date_diff('day', lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date), full_date) AS gap
    FROM days
),
seg AS (
    SELECT c.customer_segment, g.customer_key, g.gap
    FROM gaps g JOIN dim_customer c ON c.customer_key = g.customer_key
    WHERE g.gap IS NOT NULL
)
SELECT customer_segment,
    CAST(count(DISTINCT customer_key) AS BIGINT) AS repeat_customers,
    CAST(count(*) AS BIGINT) AS intervals,
    CAST(((sum(gap) * 200 + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(38,2)) AS mean_days,
    CAST(quantile_cont(gap, 0.5) AS DECIMAL(12,1)) AS median_days
FROM seg
GROUP BY customer_segment
