WITH c AS (
    SELECT count(*) AS n, count(invoice_no) AS a, count(stock_code) AS b, count(description) AS c,
        count(quantity) AS d, count(invoice_date) AS e, count(unit_price) AS f, count(customer_id) AS g, count(country) AS h
    FROM invoice_lines
)
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS row_count
FROM c, LATERAL (VALUES
    ('invoice_no', 1, 'string', a), ('stock_code', 2, 'string', b), ('description', 3, 'string', c),
    ('quantity', 4, 'int', d), ('invoice_date', 5, 'timestamp_ntz', e), ('unit_price', 6, 'decimal(12,3)', f),
    ('customer_id', 7, 'bigint', g), ('country', 8, 'string', h)) AS t(column_name, ordinal, data_type, non_null)
