-- Exact and two-place line totals with each cart's units and balance.
WITH lines AS (
    SELECT ci.cart_id, ci.sku, ci.quantity, c.price, c.price * ci.quantity AS line_total
    FROM cart_items ci LEFT JOIN combinations c ON c.sku = ci.sku
), per_cart AS (
    SELECT cart_id, SUM(quantity) AS cart_count, COALESCE(SUM(line_total), 0) AS cart_balance
    FROM lines GROUP BY cart_id
)
SELECT l.cart_id, l.sku, l.quantity, l.price,
       CAST(l.line_total AS DECIMAL(26, 4)) AS line_total,
       CAST(ROUND(l.line_total, 2) AS DECIMAL(26, 2)) AS line_total_2,
       CAST(pc.cart_count AS BIGINT) AS cart_count,
       CAST(pc.cart_balance AS DECIMAL(36, 4)) AS cart_balance
FROM lines l JOIN per_cart pc ON pc.cart_id = l.cart_id
WHERE l.price IS NOT NULL
