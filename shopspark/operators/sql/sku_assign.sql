-- SKU recomputed from product name, option codes and product id; collisions and mismatches.
WITH base AS (
    SELECT c.sku, c.product_id, p.id IS NOT NULL AS has_product, p.name,
           COALESCE(c.options, []) AS opts
    FROM combinations c LEFT JOIN products p ON p.id = c.product_id
), coded AS (
    SELECT *,
        list_transform(
            [name] || list_transform(opts, lambda o: COALESCE(o.option, '')),
            lambda s: CASE
                WHEN strlen(s) <= 2 THEN s
                WHEN length(regexp_replace(s, '[^B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z]', '', 'g')) >= 2
                    THEN upper(substring(regexp_replace(s, '[^B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z]', '', 'g'), 1, 2))
                ELSE substring(s, 1, 2) END) AS codes,
        CASE WHEN product_id <= 0 THEN 'bad_id'
             WHEN NOT has_product THEN 'no_product'
             WHEN name = '' AND len(opts) = 0 THEN 'empty_prefix' END AS reason
    FROM base
), computed AS (
    SELECT sku, product_id, reason,
           CASE WHEN reason IS NULL THEN array_to_string(codes || [CAST(product_id AS VARCHAR)], '-') END AS computed_sku
    FROM coded
)
SELECT sku, product_id, computed_sku, computed_sku = sku AS matches,
       CASE WHEN computed_sku IS NOT NULL THEN COUNT(*) OVER (PARTITION BY computed_sku) END AS collisions,
       reason
FROM computed
