SELECT CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(DISTINCT stock_code) AS BIGINT) AS stock_codes,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM invoice_lines
