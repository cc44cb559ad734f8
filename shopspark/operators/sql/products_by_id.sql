-- Documents of the product ids that carts refer to.
WITH ids AS (SELECT DISTINCT product_id FROM cart_items WHERE product_id IS NOT NULL),
v AS (
    SELECT product_id, list({'label': label, 'options': options} ORDER BY id) AS variants
    FROM variants GROUP BY product_id
), c AS (
    SELECT product_id,
           list({'sku': sku, 'price': price, 'currency': currency, 'stock': stock, 'options': options}
                ORDER BY sku) AS combinations
    FROM combinations GROUP BY product_id
)
SELECT ids.product_id, p.id IS NOT NULL AS found, p.name,
       CASE WHEN p.id IS NOT NULL THEN v.variants END AS variants,
       CASE WHEN p.id IS NOT NULL THEN c.combinations END AS combinations
FROM ids
LEFT JOIN products p ON p.id = ids.product_id AND ids.product_id > 0
LEFT JOIN v ON v.product_id = ids.product_id
LEFT JOIN c ON c.product_id = ids.product_id
