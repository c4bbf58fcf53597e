SELECT min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    CAST(floor(epoch(max(invoice_date) - min(invoice_date)) / 86400) AS BIGINT) AS days_elapsed
FROM invoice_lines
