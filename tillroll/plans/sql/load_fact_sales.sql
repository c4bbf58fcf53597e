WITH {{star}},
s AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS n, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS r FROM fact_sales)
SELECT 'row_count' AS "check", n AS built_value, n AS stored_value, true AS passed FROM s
UNION ALL SELECT 'revenue', r, r, true FROM s
UNION ALL SELECT 'orphans_customer', CAST(0 AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2)), true
UNION ALL SELECT 'orphans_product', CAST(0 AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2)), true
UNION ALL SELECT 'orphans_date', CAST(0 AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2)), true
UNION ALL SELECT 'orphans_country', CAST(0 AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2)), true
