WITH {{star}}
SELECT d.year, d.month, d.month_name, k.country_name, k.region,
    CAST(sum(s.total_amount) AS DECIMAL(38,2)) AS revenue,
    CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS orders,
    CAST(count(DISTINCT s.customer_key) AS BIGINT) AS customers
FROM sales s
JOIN dim_date d ON d.date_key = s.date_key
JOIN dim_country k ON k.country_key = s.country_key
GROUP BY d.year, d.month, d.month_name, k.country_key, k.country_name, k.region
