-- Detailed cart lines numbered per user: newest product first, then sku, cart, quantity.
SELECT ca.user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY ca.user_id
                               ORDER BY p.created_at DESC NULLS LAST, ci.sku COLLATE "C",
                                        ci.cart_id, ci.quantity) AS INTEGER) AS line_no,
       ci.cart_id, ci.product_id, ci.sku, ci.quantity, p.name, c.price
FROM cart_items ci
JOIN carts ca ON ca.id = ci.cart_id AND ca.user_id IS NOT NULL
JOIN products p ON p.id = ci.product_id
JOIN combinations c ON c.sku = ci.sku
