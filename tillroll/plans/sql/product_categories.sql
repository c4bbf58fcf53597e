WITH {{clean}},
d AS (SELECT DISTINCT description FROM clean)
SELECT d.description,
    CASE WHEN d.description IS NULL THEN 'Uncategorized'
         ELSE coalesce((SELECT k.category FROM category_keywords k WHERE contains(d.description, k.keyword)
                        ORDER BY k.priority, k.category, k.keyword LIMIT 1), 'General Giftware')
    END AS product_category
FROM d
