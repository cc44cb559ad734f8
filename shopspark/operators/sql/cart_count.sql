-- Total units over every cart of each user; 0 when none.
SELECT u.id AS user_id,
       CAST(COALESCE((SELECT SUM(ci.quantity)
                      FROM carts ca JOIN cart_items ci ON ci.cart_id = ca.id
                      WHERE ca.user_id = u.id), 0) AS BIGINT) AS cart_count
FROM users u
