-- Rows breaking a column rule: required nulls, over-long text, enums, money overflow.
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
