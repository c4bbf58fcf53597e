WITH {{star}},
total AS (SELECT sum(total_amount) AS t FROM sales),
by_month AS (SELECT sum(s.total_amount) AS g FROM sales s JOIN dim_date d ON d.date_key = s.date_key GROUP BY d.year, d.month),
by_country AS (SELECT sum(s.total_amount) AS g FROM sales s JOIN dim_country k ON k.country_key = s.country_key GROUP BY k.country_key),
by_product AS (SELECT sum(s.total_amount) AS g FROM sales s JOIN dim_product p ON p.product_key = s.product_key GROUP BY p.product_key),
v AS (
    SELECT 'fact' AS view, t AS u, t AS r FROM total
    UNION ALL SELECT 'month', sum(g), sum(round(g, 2)) FROM by_month
    UNION ALL SELECT 'country', sum(g), sum(round(g, 2)) FROM by_country
    UNION ALL SELECT 'product', sum(g), sum(round(g, 2)) FROM by_product
)
SELECT view, CAST(coalesce(u, 0) AS DECIMAL(38,2)) AS unrounded_total, CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS rounded_total,
    coalesce(u, 0) = (SELECT coalesce(t, 0) FROM total) AS passed
FROM v
