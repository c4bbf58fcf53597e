WITH c AS (SELECT country, count(*) AS n FROM invoice_lines WHERE country IS NOT NULL GROUP BY country),
top AS (SELECT country, n FROM c ORDER BY n DESC, country ASC LIMIT 1),
tot AS (SELECT coalesce(sum(n), 0) AS t FROM c)
SELECT top.country AS top_country, CAST(top.n AS BIGINT) AS top_lines, CAST(tot.t AS BIGINT) AS lines_with_country,
    CASE WHEN tot.t > 0 THEN CAST(top.n AS DOUBLE) * 100.0 / CAST(tot.t AS DOUBLE) END AS share_pct
FROM tot LEFT JOIN top ON true
