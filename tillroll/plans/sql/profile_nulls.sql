WITH c AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE invoice_no IS NULL) AS a, count(*) FILTER (WHERE stock_code IS NULL) AS b,
        count(*) FILTER (WHERE description IS NULL) AS c, count(*) FILTER (WHERE quantity IS NULL) AS d,
        count(*) FILTER (WHERE invoice_date IS NULL) AS e, count(*) FILTER (WHERE unit_price IS NULL) AS f,
        count(*) FILTER (WHERE customer_id IS NULL) AS g, count(*) FILTER (WHERE country IS NULL) AS h
    FROM invoice_lines
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls,
    CASE WHEN n = 0 THEN 0.0 ELSE CAST(nulls AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) END AS null_pct
FROM c, LATERAL (VALUES ('invoice_no', a), ('stock_code', b), ('description', c), ('quantity', d),
    ('invoice_date', e), ('unit_price', f), ('customer_id', g), ('country', h)) AS t(column_name, nulls)
