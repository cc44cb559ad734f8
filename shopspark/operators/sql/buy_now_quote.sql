-- Valid positive add commands quoted as buy-now purchases.
WITH d AS (
    SELECT * FROM cart_commands QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts) = 1
), p AS (
    SELECT *,
           TRY_CAST(NULLIF(regexp_extract(sku, '-([0-9]+)$', 1), '') AS BIGINT) AS suffix,
           CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS q
    FROM d
), r AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR user_id <= 0 THEN 'bad_user'
                WHEN op IS NULL OR op NOT IN ('add', 'set', 'remove', 'clear') THEN 'bad_op'
                WHEN op <> 'clear' AND suffix IS NULL THEN 'bad_sku'
                WHEN op IN ('add', 'set') AND q IS NULL THEN 'bad_quantity' END AS reason
    FROM p
), reqs AS (
    SELECT event_id, user_id, sku, suffix AS product_id, q AS quantity
    FROM r WHERE reason IS NULL AND op = 'add' AND q > 0
), counts AS (
    SELECT ca.user_id, SUM(ci.quantity) AS n
    FROM carts ca LEFT JOIN cart_items ci ON ci.cart_id = ca.id
    WHERE ca.user_id IS NOT NULL GROUP BY ca.user_id
), j AS (
    SELECT reqs.*, p.id IS NOT NULL AS has_product, c.sku IS NOT NULL AS has_combo, c.price, c.currency,
           CASE WHEN p.id IS NULL THEN 'no_product'
                WHEN c.sku IS NULL THEN 'no_combination'
                WHEN c.currency NOT IN ('USD', 'COP') THEN 'bad_currency' END AS reason,
           COALESCE(counts.n, 0) AS cart_count
    FROM reqs
    LEFT JOIN products p ON p.id = reqs.product_id
    LEFT JOIN combinations c ON c.product_id = reqs.product_id AND c.sku = reqs.sku
    LEFT JOIN counts ON counts.user_id = reqs.user_id
), u AS (
    SELECT *, CAST(CASE currency WHEN 'USD' THEN ROUND(price, 2) WHEN 'COP' THEN ROUND(price, 3) END AS DECIMAL(15, 4)) AS unit
    FROM j
)
SELECT event_id, sku, quantity,
       CASE WHEN reason IS NULL THEN unit END AS unit_amount,
       CAST(CASE WHEN reason IS NULL THEN unit * quantity END AS DECIMAL(26, 4)) AS total,
       CAST(cart_count AS BIGINT) AS cart_count, reason
FROM u
