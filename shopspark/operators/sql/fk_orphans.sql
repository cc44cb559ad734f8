-- Child rows whose non-null reference names no parent.
SELECT 'variants' AS table_name, 'product_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.product_id AS VARCHAR) AS value
FROM variants c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'combinations' AS table_name, 'product_id' AS column_name, CAST(c.sku AS VARCHAR) AS row_key, CAST(c.product_id AS VARCHAR) AS value
FROM combinations c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'carts' AS table_name, 'user_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.user_id AS VARCHAR) AS value
FROM carts c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL
SELECT 'store_orders' AS table_name, 'user_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.user_id AS VARCHAR) AS value
FROM store_orders c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL
SELECT 'favorites' AS table_name, 'user_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.user_id AS VARCHAR) AS value
FROM favorites c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL
SELECT 'cart_items' AS table_name, 'cart_id' AS column_name, concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)) AS row_key, CAST(c.cart_id AS VARCHAR) AS value
FROM cart_items c WHERE c.cart_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carts p WHERE p.id = c.cart_id)
UNION ALL
SELECT 'cart_items' AS table_name, 'sku' AS column_name, concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)) AS row_key, CAST(c.sku AS VARCHAR) AS value
FROM cart_items c WHERE c.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM combinations p WHERE p.sku = c.sku)
UNION ALL
SELECT 'favorites_items' AS table_name, 'favorites_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.favorites_id AS VARCHAR) AS value
FROM favorites_items c WHERE c.favorites_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM favorites p WHERE p.id = c.favorites_id)
UNION ALL
SELECT 'favorites_items' AS table_name, 'product_id' AS column_name, CAST(c.id AS VARCHAR) AS row_key, CAST(c.product_id AS VARCHAR) AS value
FROM favorites_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
