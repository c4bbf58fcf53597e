WITH {{star}},
segs(customer_segment) AS (VALUES ('VIP'), ('High Value'), ('Mid Value'), ('Low Value'))
SELECT s.customer_segment, CAST(count(c.customer_key) AS BIGINT) AS customers
FROM segs s LEFT JOIN dim_customer c ON c.customer_segment = s.customer_segment
GROUP BY s.customer_segment
