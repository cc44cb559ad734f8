-- Units held in carts per SKU against stock.
WITH held AS (
    SELECT sku, SUM(quantity) AS units, COUNT(DISTINCT cart_id) AS carts
    FROM cart_items WHERE quantity > 0 GROUP BY sku
)
SELECT c.sku, c.stock,
       CAST(COALESCE(h.units, 0) AS BIGINT) AS units_in_carts,
       CAST(COALESCE(h.carts, 0) AS BIGINT) AS carts_holding,
       COALESCE(c.stock IS NOT NULL AND COALESCE(h.units, 0) > c.stock, FALSE) AS over_committed
FROM combinations c LEFT JOIN held h ON h.sku = c.sku
