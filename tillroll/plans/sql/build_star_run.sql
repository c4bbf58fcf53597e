WITH {{star}}
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_country', CAST(count(*) AS BIGINT) FROM dim_country
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'cleaned_lines', CAST(count(*) AS BIGINT) FROM clean
