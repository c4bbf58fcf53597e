WITH {{clean}}
SELECT source_order, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM tagged WHERE rule = 'cancelled_orders'
