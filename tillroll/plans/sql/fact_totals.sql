WITH {{star}}
SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
    CAST(min(date_key) AS INTEGER) AS min_date_key, CAST(max(date_key) AS INTEGER) AS max_date_key
FROM fact_sales
