-- Listing card per product.
WITH ends AS (
    SELECT product_id, MIN(sku) AS first_sku, MAX(sku) AS last_sku FROM combinations GROUP BY product_id
)
SELECT p.id,
       CASE WHEN strlen(p.name) <= 15 THEN p.name ELSE substring(p.name, 1, 12) || '...' END AS display_name,
       e.first_sku, f.price AS first_price, e.last_sku, l.price AS last_price,
       p.images[1] AS cover_image,
       '/' || p.name || '/p/' || e.first_sku AS link,
       e.first_sku IS NULL AS no_combination,
       p.images[1] IS NULL AS no_image
FROM products p
LEFT JOIN ends e ON e.product_id = p.id
LEFT JOIN combinations f ON f.sku = e.first_sku
LEFT JOIN combinations l ON l.sku = e.last_sku
