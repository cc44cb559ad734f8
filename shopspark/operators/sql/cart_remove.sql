-- Remaining units and balance of carts after remove commands.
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
), rm AS (
    SELECT DISTINCT r.user_id, c.cart_id, r.sku FROM r JOIN c ON c.user_id = r.user_id
    WHERE r.reason IS NULL AND r.op = 'remove'
), remaining AS (
    SELECT ci.* FROM cart_items ci
    WHERE NOT EXISTS (SELECT 1 FROM rm WHERE rm.cart_id = ci.cart_id AND rm.sku = ci.sku)
), users_ AS (SELECT DISTINCT user_id, cart_id FROM rm)
SELECT u.user_id,
       CAST(COALESCE(SUM(x.quantity), 0) AS BIGINT) AS cart_count,
       CAST(COALESCE(SUM(cb.price * x.quantity), 0) AS DECIMAL(36, 4)) AS cart_balance
FROM users_ u
LEFT JOIN remaining x ON x.cart_id = u.cart_id
LEFT JOIN combinations cb ON cb.sku = x.sku
GROUP BY u.user_id
