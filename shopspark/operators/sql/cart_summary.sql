-- Units and exact value of each user's cart at current prices.
WITH priced AS (
    SELECT ci.cart_id, ci.quantity, c.price, c.currency
    FROM cart_items ci LEFT JOIN combinations c ON c.sku = ci.sku
), per_user AS (
    SELECT ca.user_id,
           SUM(p.quantity) AS units,
           SUM(p.price * p.quantity) AS value,
           COUNT(DISTINCT p.currency) AS n_cur
    FROM carts ca JOIN priced p ON p.cart_id = ca.id
    WHERE ca.user_id IS NOT NULL
    GROUP BY ca.user_id
)
SELECT u.id AS user_id,
       CAST(COALESCE(pu.units, 0) AS BIGINT) AS cart_count,
       CAST(COALESCE(pu.value, 0) AS DECIMAL(36, 4)) AS balance,
       CAST(COALESCE(pu.n_cur, 0) AS INTEGER) AS n_currencies
FROM users u LEFT JOIN per_user pu ON pu.user_id = u.id
