-- Users named by clear commands, their cart and the lines removed.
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
), users_ AS (
    SELECT DISTINCT user_id FROM r WHERE reason IS NULL AND op = 'clear'
), c AS (
    SELECT user_id, MIN(id) AS cart_id FROM carts WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, c.cart_id,
       CAST((SELECT COUNT(*) FROM cart_items ci WHERE ci.cart_id = c.cart_id) AS BIGINT) AS lines_removed
FROM users_ u LEFT JOIN c ON c.user_id = u.user_id
