-- Users with their lowest cart id and favorites id.
WITH c AS (SELECT user_id, MIN(id) AS cart_id FROM carts WHERE user_id IS NOT NULL GROUP BY user_id),
     f AS (SELECT user_id, MIN(id) AS favorites_id FROM favorites WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id AS user_id, u.name, u.email, c.cart_id, f.favorites_id,
       CASE WHEN c.cart_id IS NULL THEN 'missing_cart' WHEN f.favorites_id IS NULL THEN 'missing_favorites' END AS reason
FROM users u LEFT JOIN c ON c.user_id = u.id LEFT JOIN f ON f.user_id = u.id
