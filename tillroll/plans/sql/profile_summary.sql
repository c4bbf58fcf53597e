WITH d AS (
    SELECT coalesce(sum(n - 1), 0) AS dup FROM (
        SELECT count(*) AS n FROM invoice_lines
        GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(8 AS INTEGER) AS columns,
    CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
    CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_descriptions,
    CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
    CAST(count(*) FILTER (WHERE unit_price <= 0) AS BIGINT) AS non_positive_price,
    CAST((SELECT dup FROM d) AS BIGINT) AS duplicate_lines,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(DISTINCT stock_code) AS BIGINT) AS stock_codes,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT country) AS BIGINT) AS countries,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM invoice_lines
