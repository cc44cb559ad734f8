-- Lowest product id per exact non-empty name.
SELECT name, MIN(id) AS product_id, COUNT(*) AS n_same_name
FROM products WHERE name IS NOT NULL AND name <> '' GROUP BY name
