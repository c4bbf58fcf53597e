WITH {{star}},
days AS (
    SELECT d.day_of_week, d.day_name, d.is_weekend, sum(s.total_amount) AS s,
        count(DISTINCT s.invoice_no) AS n, sum(s.quantity) AS u
    FROM sales s JOIN dim_date d ON d.date_key = s.date_key
    GROUP BY d.day_of_week, d.day_name, d.is_weekend
)
SELECT day_of_week, day_name, is_weekend, CAST(s AS DECIMAL(38,2)) AS revenue, CAST(n AS BIGINT) AS orders,
    CAST(u AS BIGINT) AS units_sold,
    CAST(CASE WHEN n = 0 THEN NULL
         ELSE sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) * 0.01 END AS DECIMAL(38,2)) AS avg_order_value
FROM days
