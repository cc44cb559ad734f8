-- All cards cut into pages of 30 in id order.
WITH ends AS (
    SELECT product_id, MIN(sku) AS first_sku FROM combinations GROUP BY product_id
), ranked AS (
    SELECT p.*, ROW_NUMBER() OVER (ORDER BY p.id) AS rk FROM products p
)
SELECT CAST((rk - 1) // 30 + 1 AS INTEGER) AS page_no, CAST((rk - 1) % 30 + 1 AS INTEGER) AS page_pos, r.id,
       CASE WHEN strlen(r.name) <= 15 THEN r.name ELSE substring(r.name, 1, 12) || '...' END AS display_name,
       e.first_sku, f.price AS first_price,
       r.images[1] AS cover_image,
       '/' || r.name || '/p/' || e.first_sku AS link,
       e.first_sku IS NULL AS no_combination,
       r.images[1] IS NULL AS no_image
FROM ranked r
LEFT JOIN ends e ON e.product_id = r.id
LEFT JOIN combinations f ON f.sku = e.first_sku
