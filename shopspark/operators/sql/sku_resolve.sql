-- Distinct command SKUs classified as ok, malformed or unknown.
WITH s AS (
    SELECT DISTINCT sku FROM cart_commands WHERE sku IS NOT NULL
), parsed AS (
    SELECT sku, TRY_CAST(NULLIF(regexp_extract(sku, '-([0-9]+)$', 1), '') AS BIGINT) AS product_id FROM s
)
SELECT sku, product_id,
       CASE WHEN product_id IS NULL THEN 'malformed'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = parsed.product_id) THEN 'unknown'
            ELSE 'ok' END AS status
FROM parsed
