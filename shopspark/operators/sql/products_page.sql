-- First page with the default arguments: 30 products with id above 0.
WITH page AS (SELECT id FROM products WHERE id > 0 ORDER BY id LIMIT 30),
v AS (
    SELECT product_id, list({'label': label, 'options': options} ORDER BY id) AS variants
    FROM variants GROUP BY product_id
), c AS (
    SELECT product_id,
           list({'sku': sku, 'price': price, 'currency': currency, 'stock': stock, 'options': options}
                ORDER BY sku) AS combinations
    FROM combinations GROUP BY product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.id) AS INTEGER) AS page_pos, p.id, p.name, v.variants, c.combinations
FROM page JOIN products p ON p.id = page.id
LEFT JOIN v ON v.product_id = p.id
LEFT JOIN c ON c.product_id = p.id
