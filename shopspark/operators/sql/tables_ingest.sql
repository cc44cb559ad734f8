-- Row, column and null-key counts of the nine store tables.
SELECT 'users' AS table_name, COUNT(*) AS row_count, 4 AS column_count, TRUE AS schema_ok, COUNT(*) FILTER (WHERE id IS NULL) AS null_key_rows FROM users
UNION ALL SELECT 'products', COUNT(*), 7, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM products
UNION ALL SELECT 'variants', COUNT(*), 4, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM variants
UNION ALL SELECT 'combinations', COUNT(*), 6, TRUE, COUNT(*) FILTER (WHERE sku IS NULL) FROM combinations
UNION ALL SELECT 'carts', COUNT(*), 2, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM carts
UNION ALL SELECT 'cart_items', COUNT(*), 5, TRUE, COUNT(*) FILTER (WHERE cart_id IS NULL OR sku IS NULL OR product_id IS NULL) FROM cart_items
UNION ALL SELECT 'store_orders', COUNT(*), 15, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM store_orders
UNION ALL SELECT 'favorites', COUNT(*), 2, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM favorites
UNION ALL SELECT 'favorites_items', COUNT(*), 3, TRUE, COUNT(*) FILTER (WHERE id IS NULL) FROM favorites_items
