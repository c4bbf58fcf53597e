SELECT column_name, CAST(cnt AS BIGINT) AS count, mean, CASE WHEN cnt >= 2 THEN std END AS std, mn AS min, p25, p50, p75, mx AS max
FROM (
    SELECT 'quantity' AS column_name, count(quantity) AS cnt, avg(quantity) AS mean, stddev_samp(quantity) AS std,
        CAST(min(quantity) AS DOUBLE) AS mn, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
        quantile_cont(quantity, 0.75) AS p75, CAST(max(quantity) AS DOUBLE) AS mx FROM invoice_lines
    UNION ALL
    SELECT 'unit_price', count(unit_price), avg(CAST(unit_price AS DOUBLE)), stddev_samp(CAST(unit_price AS DOUBLE)),
        CAST(min(unit_price) AS DOUBLE), quantile_cont(CAST(unit_price AS DOUBLE), 0.25), quantile_cont(CAST(unit_price AS DOUBLE), 0.5),
        quantile_cont(CAST(unit_price AS DOUBLE), 0.75), CAST(max(unit_price) AS DOUBLE) FROM invoice_lines
    UNION ALL
    SELECT 'customer_id', count(customer_id), avg(customer_id), stddev_samp(customer_id),
        CAST(min(customer_id) AS DOUBLE), quantile_cont(customer_id, 0.25), quantile_cont(customer_id, 0.5),
        quantile_cont(customer_id, 0.75), CAST(max(customer_id) AS DOUBLE) FROM invoice_lines
)
