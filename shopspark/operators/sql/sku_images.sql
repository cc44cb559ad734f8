-- Product images with the SKU named in their file name.
WITH imgs AS (
    SELECT id AS product_id, unnest(images) AS image, generate_subscripts(images, 1) AS pos
    FROM products WHERE images IS NOT NULL AND len(images) > 0
), parsed AS (
    SELECT product_id, CAST(pos AS INTEGER) AS pos, image,
           string_split(image, '/SKU/')[-1] AS rest,
           contains(image, '/SKU/') AS has_marker
    FROM imgs
), stems AS (
    SELECT product_id, pos, image,
           CASE WHEN has_marker AND contains(rest, '.') THEN regexp_extract(rest, '(?s)^(.*)\.[^.]*$', 1) END AS stem
    FROM parsed
), skus AS (
    SELECT product_id, pos, image,
           CASE WHEN strlen(stem) >= 2 AND regexp_matches(stem, '[0-9]$') THEN stem END AS sku
    FROM stems
)
SELECT s.product_id, s.pos, s.image, s.sku,
       EXISTS (SELECT 1 FROM combinations c WHERE c.product_id = s.product_id AND c.sku = s.sku) AS matched
FROM skus s
