WITH {{star}},
baskets AS (
    SELECT DISTINCT s.invoice_no, s.product_key, p.stock_code
    FROM sales s JOIN dim_product p ON p.product_key = s.product_key
    WHERE s.invoice_no IS NOT NULL
),
products AS (
    SELECT stock_code, count(*) AS orders FROM baskets GROUP BY stock_code
),
pairs AS (
    SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS orders_together
    FROM baskets x JOIN baskets y ON y.invoice_no = x.invoice_no AND x.stock_code < y.stock_code
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
    CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT invoice_no) FROM baskets)
        / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN products a ON a.stock_code = product_a JOIN products b ON b.stock_code = product_b
