WITH {{star}}, {{products}},
r AS (
    SELECT stock_code, description, product_category, CAST(s AS DECIMAL(38,2)) AS revenue, units_sold,
        CAST(rank() OVER (PARTITION BY product_category ORDER BY CAST(s AS DECIMAL(38,2)) DESC) AS BIGINT) AS category_rank
    FROM prod_sums
)
SELECT * FROM r WHERE category_rank <= 3
