-- Units and orders per SKU over all recorded orders.
WITH lines AS (
    SELECT o.id, i.item.sku AS sku, i.item.quantity AS quantity
    FROM store_orders o, LATERAL (SELECT unnest(o.cart_items) AS item) i
)
SELECT sku, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT id) AS n_orders,
       EXISTS (SELECT 1 FROM combinations c WHERE c.sku = lines.sku) AS known
FROM lines WHERE sku IS NOT NULL GROUP BY sku
