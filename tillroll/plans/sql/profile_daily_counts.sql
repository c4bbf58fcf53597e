SELECT CAST(invoice_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1
