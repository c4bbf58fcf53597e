WITH {{star}},
v(table_name, column_name, rule, violations) AS (
    SELECT 'dim_customer', 'customer_key', 'primary_key', (SELECT count(*) FILTER (WHERE customer_key IS NULL) FROM dim_customer)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_product', 'product_key', 'primary_key', (SELECT count(*) FILTER (WHERE product_key IS NULL) FROM dim_product)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_key', 'primary_key', (SELECT count(*) FILTER (WHERE date_key IS NULL) FROM dim_date)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_country', 'country_key', 'primary_key', (SELECT count(*) FILTER (WHERE country_key IS NULL) FROM dim_country)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_country WHERE country_key IS NOT NULL GROUP BY country_key HAVING count(*) > 1))
    UNION ALL SELECT 'fact_sales', 'sales_id', 'primary_key', (SELECT count(*) FILTER (WHERE sales_id IS NULL) FROM fact_sales)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_sales WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'full_date', 'unique',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1))
    UNION ALL SELECT 'dim_country', 'country_name', 'unique',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_country WHERE country_name IS NOT NULL GROUP BY country_name HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'full_date', 'not_null', (SELECT count(*) FILTER (WHERE full_date IS NULL) FROM dim_date)
    UNION ALL SELECT 'fact_sales', 'invoice_no', 'not_null', (SELECT count(*) FILTER (WHERE invoice_no IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'product_key', 'not_null', (SELECT count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'date_key', 'not_null', (SELECT count(*) FILTER (WHERE date_key IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'country_key', 'not_null', (SELECT count(*) FILTER (WHERE country_key IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'quantity', 'not_null', (SELECT count(*) FILTER (WHERE quantity IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'unit_price', 'not_null', (SELECT count(*) FILTER (WHERE unit_price IS NULL) FROM fact_sales)
    UNION ALL SELECT 'fact_sales', 'total_amount', 'not_null', (SELECT count(*) FILTER (WHERE total_amount IS NULL) FROM fact_sales)
    UNION ALL SELECT 'dim_product', 'stock_code', 'max_length', (SELECT count(*) FILTER (WHERE length(stock_code) > 50) FROM dim_product)
    UNION ALL SELECT 'dim_product', 'description', 'max_length', (SELECT count(*) FILTER (WHERE length(description) > 500) FROM dim_product)
    UNION ALL SELECT 'dim_product', 'product_category', 'max_length', (SELECT count(*) FILTER (WHERE length(product_category) > 100) FROM dim_product)
    UNION ALL SELECT 'dim_customer', 'country', 'max_length', (SELECT count(*) FILTER (WHERE length(country) > 100) FROM dim_customer)
    UNION ALL SELECT 'dim_customer', 'customer_segment', 'max_length', (SELECT count(*) FILTER (WHERE length(customer_segment) > 50) FROM dim_customer)
    UNION ALL SELECT 'dim_country', 'country_name', 'max_length', (SELECT count(*) FILTER (WHERE length(country_name) > 100) FROM dim_country)
    UNION ALL SELECT 'dim_country', 'region', 'max_length', (SELECT count(*) FILTER (WHERE length(region) > 100) FROM dim_country)
    UNION ALL SELECT 'dim_date', 'month_name', 'max_length', (SELECT count(*) FILTER (WHERE length(month_name) > 20) FROM dim_date)
    UNION ALL SELECT 'dim_date', 'day_name', 'max_length', (SELECT count(*) FILTER (WHERE length(day_name) > 20) FROM dim_date)
    UNION ALL SELECT 'fact_sales', 'invoice_no', 'max_length', (SELECT count(*) FILTER (WHERE length(invoice_no) > 50) FROM fact_sales)
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
