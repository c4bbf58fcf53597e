WITH {{star}},
sold AS (
    SELECT product_key, sum(quantity) AS units_sold FROM sales GROUP BY product_key
),
returned AS (
    SELECT upper(regexp_replace(stock_code, {{ws}}, '', 'g')) AS code,
        -sum(quantity) AS units_returned, count(*) AS return_lines,
        -sum(CAST(quantity * unit_price AS DECIMAL(23,3))) AS value
    FROM (
        SELECT DISTINCT * EXCLUDE (source_order) FROM invoice_lines WHERE quantity < 0 AND customer_id IS NOT NULL
    )
    GROUP BY 1
)
SELECT p.stock_code, p.description, p.product_category,
    CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
    CAST(coalesce(r.units_returned, 0) AS BIGINT) AS units_returned,
    CAST(coalesce(r.return_lines, 0) AS BIGINT) AS return_lines,
    CAST(round(coalesce(r.value, 0), 2) AS DECIMAL(38,2)) AS returned_value,
    CASE WHEN coalesce(s.units_sold, 0) = 0 THEN NULL
         ELSE CAST(((coalesce(r.units_returned, 0) * 20000 + s.units_sold) // (2 * s.units_sold)) * 0.0001 AS DECIMAL(38,4))
    END AS return_rate
FROM dim_product p
LEFT JOIN sold s ON s.product_key = p.product_key
LEFT JOIN returned r ON r.code IS NOT DISTINCT FROM p.stock_code
