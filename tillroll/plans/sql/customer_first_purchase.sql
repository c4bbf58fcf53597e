WITH {{clean}}
SELECT customer_id, CAST(min(invoice_date) AS DATE) AS first_purchase_date FROM clean GROUP BY customer_id
