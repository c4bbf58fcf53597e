WITH c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE quantity < 0) AS q,
        count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS c, count(*) FILTER (WHERE unit_price <= 0) AS p
    FROM invoice_lines
)
SELECT CAST(q AS BIGINT) AS negative_quantity, CASE WHEN n = 0 THEN 0.0 ELSE CAST(q AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) END AS negative_quantity_pct,
    CAST(c AS BIGINT) AS cancelled, CASE WHEN n = 0 THEN 0.0 ELSE CAST(c AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) END AS cancelled_pct,
    CAST(p AS BIGINT) AS non_positive_price, CASE WHEN n = 0 THEN 0.0 ELSE CAST(p AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) END AS non_positive_price_pct
FROM c
