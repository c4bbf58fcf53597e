WITH {{star}}
SELECT customer_id, total_spend,
    CASE WHEN total_spend >= 5000 THEN 'VIP' WHEN total_spend >= 1000 THEN 'High Value'
         WHEN total_spend >= 200 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment
FROM cust_totals
