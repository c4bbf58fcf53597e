WITH {{clean}},
m AS (
    SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
        sum(round(total_amount, 2)) AS s, count(DISTINCT invoice_no) AS n
    FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name,
    CAST(s AS DECIMAL(38,2)) AS revenue, CAST(n AS BIGINT) AS orders,
    CAST(CASE WHEN n = 0 THEN NULL
         ELSE sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) * 0.01 END AS DECIMAL(38,2)) AS avg_order_value
FROM m
