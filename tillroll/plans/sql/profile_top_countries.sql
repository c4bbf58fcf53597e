SELECT country, CAST(count(*) AS BIGINT) AS lines FROM invoice_lines WHERE country IS NOT NULL
GROUP BY country ORDER BY lines DESC, country ASC LIMIT 10
