WITH {{star}}
SELECT d.year, d.month, d.month_name, p.product_category,
    CAST(sum(s.total_amount) AS DECIMAL(38,2)) AS revenue,
    CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS orders,
    CAST(sum(s.quantity) AS BIGINT) AS units_sold
FROM sales s
JOIN dim_date d ON d.date_key = s.date_key
JOIN dim_product p ON p.product_key = s.product_key
GROUP BY d.year, d.month, d.month_name, p.product_category
