SELECT source_order, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    CAST(quantity * unit_price AS DECIMAL(23,3)) AS return_amount
FROM invoice_lines WHERE quantity < 0
