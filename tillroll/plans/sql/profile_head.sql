SELECT source_order, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM invoice_lines ORDER BY source_order LIMIT 10
