-- Cart lines with product and combination fields; lines without both are dropped.
SELECT ca.user_id, ci.cart_id, ci.product_id, ci.sku, ci.quantity,
       p.name, p.short_description, p.images, c.price, c.currency, c.options
FROM cart_items ci
JOIN carts ca ON ca.id = ci.cart_id AND ca.user_id IS NOT NULL
JOIN products p ON p.id = ci.product_id
JOIN combinations c ON c.sku = ci.sku
