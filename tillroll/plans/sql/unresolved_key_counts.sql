WITH {{star}},
c AS (
    SELECT count(*) FILTER (WHERE customer_key IS NULL) AS customer,
        count(*) FILTER (WHERE product_key IS NULL) AS product,
        count(*) FILTER (WHERE date_key IS NULL) AS date,
        count(*) FILTER (WHERE country_key IS NULL) AS country,
        count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL OR country_key IS NULL) AS any_key
    FROM keyed
)
SELECT 'customer' AS dimension, CAST(customer AS BIGINT) AS lines FROM c
UNION ALL SELECT 'product', CAST(product AS BIGINT) FROM c
UNION ALL SELECT 'date', CAST(date AS BIGINT) FROM c
UNION ALL SELECT 'country', CAST(country AS BIGINT) FROM c
UNION ALL SELECT 'any', CAST(any_key AS BIGINT) FROM c
