-- The five products most often in one order with each product.
WITH o AS (SELECT ROW_NUMBER() OVER () AS n, cart_items FROM store_orders),
l AS (
    SELECT DISTINCT n, c.product_id
    FROM (SELECT n, UNNEST(cart_items).sku AS sku FROM o) i JOIN combinations c ON c.sku = i.sku
    WHERE c.product_id IS NOT NULL
), p AS (
    SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS n_together
    FROM l a JOIN l b ON a.n = b.n AND a.product_id <> b.product_id GROUP BY ALL
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY n_together DESC, other_id) AS INTEGER) AS rank FROM p
)
SELECT r.product_id, rank, other_id, n_together, n_together / t.n_orders AS share
FROM r JOIN (SELECT product_id, COUNT(*) AS n_orders FROM l GROUP BY 1) t ON t.product_id = r.product_id
WHERE rank <= 5
