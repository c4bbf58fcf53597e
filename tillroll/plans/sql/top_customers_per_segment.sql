WITH {{star}}, {{customers}},
r AS (
    SELECT customer_id, customer_segment, country_name, total_orders, total_revenue, avg_order_value,
        first_order_date, last_order_date,
        CAST(row_number() OVER (PARTITION BY customer_segment
             ORDER BY total_revenue DESC, customer_id ASC NULLS LAST, country_name ASC NULLS LAST) AS BIGINT) AS segment_rank
    FROM cust_view
)
SELECT * FROM r WHERE segment_rank <= 5
