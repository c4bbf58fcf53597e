cust_sums AS (
    SELECT c.customer_id, c.customer_segment, c.first_purchase_date, k.country_name,
        CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS total_orders, sum(s.total_amount) AS s, count(*) AS line_count,
        min(d.full_date) AS first_order_date, max(d.full_date) AS last_order_date
    FROM sales s
    JOIN dim_date d ON d.date_key = s.date_key
    JOIN dim_customer c ON c.customer_key = s.customer_key
    JOIN dim_country k ON k.country_key = s.country_key
    GROUP BY c.customer_key, c.customer_id, c.customer_segment, c.first_purchase_date, k.country_key, k.country_name
),
cust_view AS (
    SELECT *, CAST(s AS DECIMAL(38,2)) AS total_revenue,
        CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + line_count) // (2 * line_count)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value
    FROM cust_sums
)
