WITH {{star}},
per_customer AS (
    SELECT c.customer_id, c.customer_segment, max(d.full_date) AS last_order_date,
        CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS frequency,
        CAST(sum(s.total_amount) AS DECIMAL(38,2)) AS monetary
    FROM sales s
    JOIN dim_date d ON d.date_key = s.date_key
    JOIN dim_customer c ON c.customer_key = s.customer_key
    GROUP BY c.customer_key, c.customer_id, c.customer_segment
),
with_recency AS (
    SELECT *, CAST(date_diff('day', last_order_date, max(last_order_date) OVER ()) AS INTEGER) AS recency_days
    FROM per_customer
),
scored AS (
    SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM with_recency
)
SELECT customer_id, customer_segment, last_order_date, recency_days, frequency, monetary,
    r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM scored
