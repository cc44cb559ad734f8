-- What each person with several accounts owns once these are joined.
WITH m AS (SELECT id, lower(trim(email)) AS email FROM users WHERE email IS NOT NULL),
p AS (
    SELECT id AS user_id, MIN(id) OVER (PARTITION BY email) AS kept_id, COUNT(*) OVER (PARTITION BY email) AS n
    FROM m WHERE email <> '' AND length(email) <= 50
), g AS (SELECT DISTINCT user_id, kept_id FROM p WHERE n > 1),
lines AS (
    SELECT kept_id, sku, SUM(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM cart_items) i JOIN (SELECT DISTINCT id, user_id FROM carts) c ON c.id = i.cart_id JOIN g USING (user_id)
    GROUP BY ALL
), c AS (SELECT kept_id, COUNT(*) AS cart_lines, SUM(quantity) AS cart_units FROM lines GROUP BY 1),
f AS (
    SELECT kept_id, COUNT(DISTINCT product_id) AS favorite_products
    FROM favorites_items i JOIN favorites l ON l.id = i.favorites_id JOIN g USING (user_id) GROUP BY 1
), o AS (SELECT kept_id, COUNT(*) AS n_orders FROM store_orders JOIN g USING (user_id) GROUP BY 1)
SELECT k.kept_id AS user_id, k.merged_ids, CAST(COALESCE(cart_lines, 0) AS BIGINT) AS cart_lines, CAST(COALESCE(cart_units, 0) AS BIGINT) AS cart_units,
       COALESCE(favorite_products, 0) AS favorite_products, COALESCE(n_orders, 0) AS n_orders
FROM (
    SELECT kept_id, COALESCE(list_sort(list(DISTINCT user_id) FILTER (user_id <> kept_id)), []) AS merged_ids FROM g GROUP BY 1
) k LEFT JOIN c USING (kept_id) LEFT JOIN f USING (kept_id) LEFT JOIN o USING (kept_id)
