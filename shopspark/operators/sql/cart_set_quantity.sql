-- Touched lines after unchecked set commands, with line and cart balances.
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
), c AS (
    SELECT user_id, MIN(id) AS cart_id FROM carts WHERE user_id IS NOT NULL GROUP BY user_id
), sets AS (
    SELECT c.cart_id, r.sku, r.q, r.ts, r.event_id
    FROM r JOIN c ON c.user_id = r.user_id JOIN combinations cb ON cb.sku = r.sku
    WHERE r.reason IS NULL AND r.op = 'set'
), latest AS (
    SELECT cart_id, sku, arg_max(q, (ts, event_id)) AS q FROM sets GROUP BY cart_id, sku
), starts AS (
    SELECT cart_id, sku, SUM(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM cart_items WHERE cart_id IS NOT NULL AND sku IS NOT NULL)
    GROUP BY cart_id, sku
), lines AS (
    SELECT COALESCE(s.cart_id, l.cart_id) AS cart_id, COALESCE(s.sku, l.sku) AS sku,
           COALESCE(l.q, s.quantity) AS quantity
    FROM starts s FULL JOIN latest l ON l.cart_id = s.cart_id AND l.sku = s.sku
), totals AS (
    SELECT x.cart_id, SUM(x.quantity) AS cart_count, COALESCE(SUM(cb.price * x.quantity), 0) AS cart_balance
    FROM lines x LEFT JOIN combinations cb ON cb.sku = x.sku GROUP BY x.cart_id
)
SELECT l.cart_id, l.sku, l.q AS quantity,
       CAST(cb.price * l.q AS DECIMAL(26, 4)) AS line_balance,
       CAST(t.cart_count AS BIGINT) AS cart_count, CAST(t.cart_balance AS DECIMAL(36, 4)) AS cart_balance
FROM latest l JOIN totals t ON t.cart_id = l.cart_id LEFT JOIN combinations cb ON cb.sku = l.sku
