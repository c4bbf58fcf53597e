WITH {{star}},
c AS (
    SELECT 'dim_customer' AS table_name, count(*) AS n FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_country', count(*) FROM dim_country
)
SELECT table_name, CAST(n AS BIGINT) AS row_count FROM c
UNION ALL
SELECT 'all_dimensions', CAST(sum(n) AS BIGINT) FROM c
