-- Cart lines of carts that belong to a user.
SELECT ca.user_id, ci.cart_id, ci.product_id, ci.sku, ci.quantity
FROM cart_items ci JOIN carts ca ON ca.id = ci.cart_id
WHERE ca.user_id IS NOT NULL
