tagged AS (
    SELECT *,
        CASE
            WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancelled_orders'
            WHEN coalesce(stock_code IN ('POST', 'M', 'DOT', 'BANK CHARGES', 'AMAZONFEE'), false) THEN 'non_product_codes'
            WHEN NOT coalesce(quantity > 0, false) THEN 'invalid_quantity'
            WHEN NOT coalesce(unit_price > 0, false) THEN 'invalid_price'
        END AS rule
    FROM invoice_lines
),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
        ORDER BY source_order) AS copy_no
    FROM tagged WHERE rule IS NULL
),
clean AS (
    SELECT source_order, invoice_no, upper(stock_code) AS stock_code,
        upper(regexp_replace(description, {{ws}}, '', 'g')) AS description,
        quantity, invoice_date, unit_price, customer_id, country,
        CAST(quantity * unit_price AS DECIMAL(23,3)) AS total_amount, false AS is_return
    FROM copies WHERE copy_no = 1
)
