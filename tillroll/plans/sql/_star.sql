{{clean}},
lines AS (
    SELECT *, regexp_replace(stock_code, {{ws}}, '', 'g') AS code,
        regexp_replace(country, {{ws}}, '', 'g') AS ctry
    FROM clean
),
dim_country AS (
    SELECT CAST(row_number() OVER (ORDER BY d.country_name ASC NULLS LAST) AS BIGINT) AS country_key,
        d.country_name, coalesce(r.region, 'Other') AS region
    FROM (SELECT DISTINCT ctry AS country_name FROM lines) d
    LEFT JOIN country_regions r ON r.country_name = d.country_name
),
prod_first AS (
    SELECT code AS stock_code, nullif(description, '') AS description FROM (
        SELECT code, description, row_number() OVER (PARTITION BY code ORDER BY source_order) AS rn FROM lines
    ) WHERE rn = 1
),
prod_cat AS (
    SELECT p.stock_code, p.description,
        CASE WHEN p.description IS NULL THEN 'Uncategorized'
             ELSE coalesce((SELECT k.category FROM category_keywords k
                            WHERE contains(p.description, k.keyword)
                            ORDER BY k.priority, k.category, k.keyword LIMIT 1), 'General Giftware')
        END AS product_category
    FROM prod_first p
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY stock_code ASC NULLS LAST) AS BIGINT) AS product_key,
        stock_code, description, product_category
    FROM prod_cat
),
cust_totals AS (
    SELECT customer_id, CAST(min(invoice_date) AS DATE) AS first_purchase_date,
        CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_spend
    FROM lines GROUP BY customer_id
),
cust_country AS (
    SELECT customer_id, country FROM (
        SELECT customer_id, ctry AS country,
            row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, ctry ASC) AS rn
        FROM lines WHERE ctry IS NOT NULL GROUP BY customer_id, ctry
    ) WHERE rn = 1
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY t.customer_id) AS BIGINT) AS customer_key,
        t.customer_id, t.first_purchase_date, c.country,
        CASE WHEN t.total_spend >= 5000 THEN 'VIP' WHEN t.total_spend >= 1000 THEN 'High Value'
             WHEN t.total_spend >= 200 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment
    FROM cust_totals t JOIN cust_country c ON c.customer_id = t.customer_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
        CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
        CAST(weekofyear(d) AS INTEGER) AS week, CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
        CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
        isodow(d) >= 6 AS is_weekend, false AS is_holiday
    FROM (
        SELECT CAST(unnest(generate_series(CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
        FROM lines WHERE invoice_date IS NOT NULL HAVING count(*) > 0
    )
),
keyed AS (
    SELECT l.*, c.customer_key, p.product_key, d.date_key, k.country_key
    FROM lines l
    LEFT JOIN dim_customer c ON c.customer_id = l.customer_id
    LEFT JOIN dim_product p ON p.stock_code IS NOT DISTINCT FROM l.code
    LEFT JOIN dim_date d ON d.full_date = CAST(l.invoice_date AS DATE)
    LEFT JOIN dim_country k ON k.country_name IS NOT DISTINCT FROM l.ctry
),
fact_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY source_order) AS BIGINT) AS sales_id, invoice_no,
        customer_key, product_key, date_key, country_key, quantity,
        CAST(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
        CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS total_amount, false AS is_return
    FROM keyed
    WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL AND country_key IS NOT NULL
),
sales AS (
    SELECT * FROM fact_sales WHERE NOT is_return
)
