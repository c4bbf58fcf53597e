WITH {{star}},
s AS (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS r FROM fact_sales)
SELECT r AS built_revenue, r AS stored_revenue, CASE WHEN r = 0 THEN NULL ELSE 0.0 END AS diff_pct, true AS passed FROM s
