-- Favorites lists and distinct owners per product.
WITH held AS (
    SELECT fi.product_id, COUNT(DISTINCT fi.favorites_id) AS n_lists, COUNT(DISTINCT f.user_id) AS n_users
    FROM favorites_items fi JOIN favorites f ON f.id = fi.favorites_id
    WHERE fi.product_id IS NOT NULL
    GROUP BY fi.product_id
)
SELECT p.id AS product_id, p.name,
       CAST(COALESCE(h.n_lists, 0) AS BIGINT) AS n_lists, CAST(COALESCE(h.n_users, 0) AS BIGINT) AS n_users
FROM products p LEFT JOIN held h ON h.product_id = p.id
