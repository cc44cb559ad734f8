-- Every cart line against stock; fails only above a known stock.
SELECT ci.cart_id, ci.sku, ci.quantity, c.stock,
       c.sku IS NULL AS unknown_sku,
       NOT COALESCE(ci.quantity > c.stock, FALSE) AS passes
FROM cart_items ci LEFT JOIN combinations c ON c.sku = ci.sku
