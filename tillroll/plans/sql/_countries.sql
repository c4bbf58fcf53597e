country_sums AS (
    SELECT k.country_name, k.region, sum(s.total_amount) AS s,
        CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS orders,
        CAST(count(DISTINCT s.customer_key) AS BIGINT) AS customers
    FROM sales s JOIN dim_country k ON k.country_key = s.country_key
    GROUP BY k.country_key, k.country_name, k.region
)
