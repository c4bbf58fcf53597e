WITH {{star}},
o AS (
    SELECT count(*) FILTER (WHERE c.customer_key IS NULL) AS oc,
        count(*) FILTER (WHERE p.product_key IS NULL) AS op,
        count(*) FILTER (WHERE d.date_key IS NULL) AS od,
        count(*) FILTER (WHERE k.country_key IS NULL) AS ok
    FROM fact_sales f
    LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    LEFT JOIN dim_date d ON d.date_key = f.date_key
    LEFT JOIN dim_country k ON k.country_key = f.country_key
)
SELECT 'customer_key' AS foreign_key, CAST(oc AS BIGINT) AS orphans, oc = 0 AS passed FROM o
UNION ALL SELECT 'product_key', CAST(op AS BIGINT), op = 0 FROM o
UNION ALL SELECT 'date_key', CAST(od AS BIGINT), od = 0 FROM o
UNION ALL SELECT 'country_key', CAST(ok AS BIGINT), ok = 0 FROM o
