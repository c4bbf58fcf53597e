WITH {{clean}},
rules(rule_order, rule) AS (VALUES
    (1, 'null_customer_id'), (2, 'cancelled_orders'), (3, 'non_product_codes'),
    (4, 'invalid_quantity'), (5, 'invalid_price'), (6, 'duplicates')),
charged AS (
    SELECT rule, count(*) AS n FROM tagged WHERE rule IS NOT NULL GROUP BY rule
    UNION ALL
    SELECT 'duplicates', count(*) FROM copies WHERE copy_no > 1
),
totals AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS initial_rows, (SELECT count(*) FROM clean) AS final_rows
)
SELECT CAST(r.rule_order AS INTEGER) AS rule_order, r.rule,
    CAST(coalesce(c.n, 0) AS BIGINT) AS removed,
    CAST(CASE WHEN t.initial_rows = 0 THEN 0
         ELSE ((2 * coalesce(c.n, 0) * 10000 + t.initial_rows) // (2 * t.initial_rows)) * 0.01 END AS DECIMAL(5,2)) AS removed_pct,
    CAST(t.initial_rows AS BIGINT) AS initial_rows, CAST(t.final_rows AS BIGINT) AS final_rows,
    CAST(t.initial_rows - t.final_rows AS BIGINT) AS total_removed,
    CAST(CASE WHEN t.initial_rows = 0 THEN 0
         ELSE ((2 * t.final_rows * 10000 + t.initial_rows) // (2 * t.initial_rows)) * 0.01 END AS DECIMAL(5,2)) AS retention_pct
FROM rules r CROSS JOIN totals t LEFT JOIN charged c ON c.rule = r.rule
