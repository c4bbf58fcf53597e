WITH {{clean}}
SELECT source_order, invoice_no, stock_code, nullif(description, '') AS description, quantity, invoice_date, unit_price, customer_id, country, total_amount, is_return
FROM clean
