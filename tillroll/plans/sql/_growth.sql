growth AS (
    SELECT year, month, month_name, CAST(s AS DECIMAL(38,2)) AS revenue, n,
        CAST(lag(s) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS prev
    FROM monthly
),
growth2 AS (
    SELECT *, CAST(revenue - prev AS DECIMAL(38,2)) AS change,
        CAST(CASE WHEN prev IS NULL OR prev = 0 THEN NULL
             ELSE sign(revenue - prev) * sign(prev)
                  * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST(prev * 100 AS HUGEINT)))
                     // (2 * abs(CAST(prev * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38,2)) AS pct
    FROM growth
)
