-- Per user, what the store functions return: units, exact balance and line count of the carts.
WITH lines AS (
    SELECT c.user_id, ci.quantity, cb.price
    FROM carts c JOIN cart_items ci ON ci.cart_id = c.id LEFT JOIN combinations cb ON cb.sku = ci.sku
)
SELECT u.id AS user_id,
       CAST(COALESCE((SELECT SUM(quantity) FROM lines l WHERE l.user_id = u.id), 0) AS BIGINT) AS cart_count,
       CAST(COALESCE((SELECT SUM(price * quantity) FROM lines l WHERE l.user_id = u.id), 0) AS DECIMAL(36, 4)) AS balance,
       CAST((SELECT COUNT(*) FROM lines l WHERE l.user_id = u.id) AS BIGINT) AS n_lines
FROM users u
