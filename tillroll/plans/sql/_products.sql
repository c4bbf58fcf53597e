prod_sums AS (
    SELECT p.stock_code, p.description, p.product_category,
        sum(s.total_amount) AS s, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
        CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS orders,
        sum(s.unit_price) AS price_sum, count(*) AS line_count
    FROM sales s JOIN dim_product p ON p.product_key = s.product_key
    GROUP BY p.product_key, p.stock_code, p.description, p.product_category
)
