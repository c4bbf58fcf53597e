WITH {{star}}
SELECT product_key, stock_code, description FROM dim_product WHERE stock_code IN ('POST', 'M')
