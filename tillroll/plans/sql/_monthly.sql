monthly AS (
    SELECT d.year, d.month, d.month_name, sum(s.total_amount) AS s, count(DISTINCT s.invoice_no) AS n
    FROM sales s JOIN dim_date d ON d.date_key = s.date_key
    GROUP BY d.year, d.month, d.month_name
)
