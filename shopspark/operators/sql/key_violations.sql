-- Key values held by two or more rows, per declared primary and unique key.
SELECT 'users' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'products' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'variants' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM variants WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'combinations' AS table_name, 'sku' AS key_columns, concat_ws('|', CAST(sku AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM combinations WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) >= 2
UNION ALL
SELECT 'carts' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM carts WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'store_orders' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM store_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'favorites' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM favorites WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'favorites_items' AS table_name, 'id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM favorites_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'users' AS table_name, 'email' AS key_columns, concat_ws('|', CAST(email AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2
UNION ALL
SELECT 'variants' AS table_name, 'product_id,label' AS key_columns, concat_ws('|', CAST(product_id AS VARCHAR), CAST(label AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM variants WHERE product_id IS NOT NULL AND label IS NOT NULL GROUP BY product_id, label HAVING COUNT(*) >= 2
UNION ALL
SELECT 'carts' AS table_name, 'user_id' AS key_columns, concat_ws('|', CAST(user_id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM carts WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'cart_items' AS table_name, 'sku,product_id,cart_id' AS key_columns, concat_ws('|', CAST(sku AS VARCHAR), CAST(product_id AS VARCHAR), CAST(cart_id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM cart_items WHERE sku IS NOT NULL AND product_id IS NOT NULL AND cart_id IS NOT NULL GROUP BY sku, product_id, cart_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'store_orders' AS table_name, 'id,user_id,order_id' AS key_columns, concat_ws('|', CAST(id AS VARCHAR), CAST(user_id AS VARCHAR), CAST(order_id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM store_orders WHERE id IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY id, user_id, order_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'favorites' AS table_name, 'user_id' AS key_columns, concat_ws('|', CAST(user_id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM favorites WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'favorites_items' AS table_name, 'favorites_id,product_id' AS key_columns, concat_ws('|', CAST(favorites_id AS VARCHAR), CAST(product_id AS VARCHAR)) AS key_value, COUNT(*) AS n_rows
FROM favorites_items WHERE favorites_id IS NOT NULL AND product_id IS NOT NULL GROUP BY favorites_id, product_id HAVING COUNT(*) >= 2
