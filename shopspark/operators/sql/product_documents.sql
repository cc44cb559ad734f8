-- Products with their variants (by variant id) and combinations (by sku) nested.
WITH v AS (
    SELECT product_id, list({'label': label, 'options': options} ORDER BY id) AS variants
    FROM variants GROUP BY product_id
), c AS (
    SELECT product_id,
           list({'sku': sku, 'price': price, 'currency': currency, 'stock': stock, 'options': options}
                ORDER BY sku) AS combinations
    FROM combinations GROUP BY product_id
)
SELECT p.id, p.name, p.description, p.short_description, p.images, p.created_at, p.updated_at,
       v.variants, c.combinations
FROM products p
LEFT JOIN v ON v.product_id = p.id
LEFT JOIN c ON c.product_id = p.id
