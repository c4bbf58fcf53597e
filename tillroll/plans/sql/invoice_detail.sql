WITH {{star}},
first_invoice AS (SELECT invoice_no FROM fact_sales ORDER BY sales_id LIMIT 1)
SELECT f.invoice_no, d.full_date, c.customer_id, k.country_name,
    CAST(sum(f.quantity) AS BIGINT) AS total_units, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM fact_sales f
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN dim_country k ON k.country_key = f.country_key
WHERE f.invoice_no = (SELECT invoice_no FROM first_invoice)
GROUP BY f.invoice_no, d.full_date, c.customer_id, k.country_name
