WITH {{star}}
SELECT customer_id, country FROM cust_country
