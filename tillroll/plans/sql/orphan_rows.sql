WITH {{star}}
SELECT f.sales_id, f.invoice_no, f.customer_key, f.product_key, f.date_key, f.country_key, f.quantity,
    f.unit_price, f.total_amount, f.is_return, CAST(NULL AS TIMESTAMPTZ) AS created_at
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)
