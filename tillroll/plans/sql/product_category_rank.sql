WITH {{star}}, {{products}},
r AS (SELECT stock_code, description, product_category, CAST(round(s, 0) AS DECIMAL(38,0)) AS revenue, units_sold FROM prod_sums)
SELECT *, CAST(rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS BIGINT) AS category_rank FROM r
