SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_lines FROM (
    SELECT count(*) AS n FROM invoice_lines
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
)
