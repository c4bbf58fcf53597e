WITH {{star}},
mix AS (
    SELECT k.region, p.product_category, sum(s.total_amount) AS s
    FROM sales s
    JOIN dim_country k ON k.country_key = s.country_key
    JOIN dim_product p ON p.product_key = s.product_key
    GROUP BY k.region, p.product_category
),
shares AS (
    SELECT *, sum(s) OVER (PARTITION BY region) AS region_s FROM mix
)
SELECT region, product_category, CAST(s AS DECIMAL(38,2)) AS revenue,
    CAST(CASE WHEN region_s = 0 THEN NULL
         ELSE sign(s) * sign(region_s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + abs(CAST(region_s * 100 AS HUGEINT)))
              // (2 * abs(CAST(region_s * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38,2)) AS share_pct
FROM shares
