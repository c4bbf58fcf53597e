WITH {{clean}},
days AS (
    SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM clean WHERE invoice_date IS NOT NULL
),
spend AS (
    SELECT d.customer_id, d.day, CAST(sum(c.total_amount) AS DECIMAL(38,3)) AS spend
    FROM days d JOIN clean c ON c.customer_id = d.customer_id AND CAST(c.invoice_date AS DATE) <= d.day
    GROUP BY d.customer_id, d.day
),
periods AS (
    SELECT customer_id,
        CASE WHEN spend >= 5000 THEN 'VIP' WHEN spend >= 1000 THEN 'High Value'
             WHEN spend >= 200 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment,
        min(day) AS valid_from, min(spend) AS spend_at_start
    FROM spend GROUP BY 1, 2
),
followed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS following FROM periods
)
SELECT customer_id, customer_segment, valid_from, CAST(following - 1 AS DATE) AS valid_to,
    following IS NULL AS is_current, spend_at_start
FROM followed
