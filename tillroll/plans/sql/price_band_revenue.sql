WITH {{star}},
bands(price_band, price_from, price_to) AS (
    VALUES ('under 1', 0, 1), ('1 to 2', 1, 2), ('2 to 5', 2, 5), ('5 to 10', 5, 10), ('10 to 20', 10, 20),
        ('20 and over', 20, 1000000000)
)
SELECT price_band, CAST(price_from AS DECIMAL(10,2)) AS price_from,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
FROM bands LEFT JOIN sales ON unit_price >= price_from AND unit_price < price_to
GROUP BY price_band, price_from
