-- Violations counted per table, check and column.
WITH cv AS (
SELECT * FROM (
SELECT 'users', CAST(c.id AS VARCHAR), 'name', 'too_long' FROM users c WHERE length(c.name) > 50
UNION ALL
SELECT 'users', CAST(c.id AS VARCHAR), 'email', 'too_long' FROM users c WHERE length(c.email) > 50
UNION ALL
SELECT 'products', CAST(c.id AS VARCHAR), 'name', 'null_required' FROM products c WHERE c.name IS NULL
UNION ALL
SELECT 'products', CAST(c.id AS VARCHAR), 'description', 'null_required' FROM products c WHERE c.description IS NULL
UNION ALL
SELECT 'products', CAST(c.id AS VARCHAR), 'name', 'too_long' FROM products c WHERE length(c.name) > 255
UNION ALL
SELECT 'products', CAST(c.id AS VARCHAR), 'short_description', 'too_long' FROM products c WHERE length(c.short_description) > 255
UNION ALL
SELECT 'variants', CAST(c.id AS VARCHAR), 'label', 'null_required' FROM variants c WHERE c.label IS NULL
UNION ALL
SELECT 'variants', CAST(c.id AS VARCHAR), 'product_id', 'null_required' FROM variants c WHERE c.product_id IS NULL
UNION ALL
SELECT 'variants', CAST(c.id AS VARCHAR), 'label', 'too_long' FROM variants c WHERE length(c.label) > 50
UNION ALL
SELECT 'variants', CAST(c.id AS VARCHAR), 'options.option', 'too_long' FROM variants c WHERE list_bool_or(list_transform(c.options, lambda o: length(o.option) > 50))
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'price', 'null_required' FROM combinations c WHERE c.price IS NULL
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'currency', 'null_required' FROM combinations c WHERE c.currency IS NULL
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'product_id', 'null_required' FROM combinations c WHERE c.product_id IS NULL
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'sku', 'too_long' FROM combinations c WHERE length(c.sku) > 255
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'options.option', 'too_long' FROM combinations c WHERE list_bool_or(list_transform(c.options, lambda o: length(o.option) > 50))
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'currency', 'bad_enum' FROM combinations c WHERE c.currency IS NOT NULL AND c.currency NOT IN ('USD', 'COP')
UNION ALL
SELECT 'combinations', CAST(c.sku AS VARCHAR), 'price', 'decimal_overflow' FROM combinations c WHERE abs(c.price) >= 100000000000
UNION ALL
SELECT 'cart_items', concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)), 'cart_id', 'null_required' FROM cart_items c WHERE c.cart_id IS NULL
UNION ALL
SELECT 'cart_items', concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)), 'sku', 'null_required' FROM cart_items c WHERE c.sku IS NULL
UNION ALL
SELECT 'cart_items', concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)), 'product_id', 'null_required' FROM cart_items c WHERE c.product_id IS NULL
UNION ALL
SELECT 'cart_items', concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)), 'quantity', 'null_required' FROM cart_items c WHERE c.quantity IS NULL
UNION ALL
SELECT 'cart_items', concat_ws('|', CAST(c.cart_id AS VARCHAR), c.sku, CAST(c.product_id AS VARCHAR)), 'sku', 'too_long' FROM cart_items c WHERE length(c.sku) > 255
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'order_id', 'null_required' FROM store_orders c WHERE c.order_id IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'user_id', 'null_required' FROM store_orders c WHERE c.user_id IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'cart_items', 'null_required' FROM store_orders c WHERE c.cart_items IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payer_id', 'null_required' FROM store_orders c WHERE c.payer_id IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'currency', 'null_required' FROM store_orders c WHERE c.currency IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'total', 'null_required' FROM store_orders c WHERE c.total IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payment_provider', 'null_required' FROM store_orders c WHERE c.payment_provider IS NULL
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'order_id', 'too_long' FROM store_orders c WHERE length(c.order_id) > 255
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payer_name', 'too_long' FROM store_orders c WHERE length(c.payer_name) > 255
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payer_email', 'too_long' FROM store_orders c WHERE length(c.payer_email) > 255
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payer_id', 'too_long' FROM store_orders c WHERE length(c.payer_id) > 255
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'currency', 'bad_enum' FROM store_orders c WHERE c.currency IS NOT NULL AND c.currency NOT IN ('USD', 'COP')
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'status', 'bad_enum' FROM store_orders c WHERE c.status IS NOT NULL AND c.status NOT IN ('COMPLETED', 'PENDING', 'PARTIALLY_REFUNDED', 'DECLINED', 'REFUNDED', 'FAILED')
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'payment_provider', 'bad_enum' FROM store_orders c WHERE c.payment_provider IS NOT NULL AND c.payment_provider NOT IN ('paypal')
UNION ALL
SELECT 'store_orders', CAST(c.id AS VARCHAR), 'total', 'decimal_overflow' FROM store_orders c WHERE abs(c.total) >= 100000000000
) v(table_name, row_key, column_name, "check")
), kv AS (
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
), fo AS (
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
)
SELECT table_name, "check", column_name, COUNT(*) AS violating_rows FROM cv GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_key', key_columns, CAST(SUM(n_rows) AS BIGINT) FROM kv GROUP BY ALL
UNION ALL
SELECT table_name, 'orphan', column_name, COUNT(*) FROM fo GROUP BY ALL
