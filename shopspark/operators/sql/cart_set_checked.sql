-- Outcome of every checked set-quantity command; a line has the quantity of its latest accepted command.
WITH c AS (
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
    )
    SELECT event_id, ts, user_id, op, sku,
           CASE WHEN op IS DISTINCT FROM 'clear' THEN suffix END AS product_id,
           CASE WHEN reason IS NULL AND op IN ('add', 'set') THEN q END AS quantity_value,
           reason IS NULL AS valid, reason
    FROM r
), own AS (SELECT user_id, MIN(id) AS cart_id FROM carts WHERE user_id IS NOT NULL GROUP BY 1),
lines AS (SELECT cart_id, sku, SUM(quantity) AS quantity FROM (SELECT DISTINCT * FROM cart_items) GROUP BY ALL),
s AS (
    SELECT c.event_id, c.ts, c.user_id, c.sku, own.cart_id, c.quantity_value AS q,
           CASE WHEN own.cart_id IS NULL THEN 'unknown_user' WHEN k.sku IS NULL THEN 'unknown_sku'
                WHEN c.quantity_value <= 0 THEN 'non_positive' WHEN c.quantity_value > k.stock THEN 'over_stock' END AS reason
    FROM c LEFT JOIN own USING (user_id) LEFT JOIN combinations k ON k.sku = c.sku
    WHERE c.valid AND c.op = 'set'
)
SELECT event_id, user_id, s.sku, reason IS NULL AS accepted, reason,
       CASE WHEN reason IN ('unknown_user', 'unknown_sku') THEN NULL
            ELSE COALESCE(LAST_VALUE(CASE WHEN reason IS NULL THEN q END IGNORE NULLS) OVER (
                PARTITION BY s.cart_id, s.sku ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lines.quantity, 0)
       END AS quantity_after
FROM s LEFT JOIN lines ON lines.cart_id = s.cart_id AND lines.sku = s.sku
