-- Raw quantity texts read as the cart widget does, clamped to 1..99.
WITH t AS (
    SELECT DISTINCT quantity AS quantity_text FROM cart_commands WHERE quantity IS NOT NULL
), l AS (
    SELECT quantity_text,
           TRY_CAST(NULLIF(regexp_extract(quantity_text, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1), '') AS DOUBLE) AS lead
    FROM t
)
SELECT quantity_text,
       CAST(LEAST(GREATEST(COALESCE(lead, 1), 1), 99) AS INTEGER) AS typed,
       CAST(LEAST(GREATEST(COALESCE(lead, 0) + 1, 1), 99) AS INTEGER) AS step_up,
       CAST(LEAST(GREATEST(COALESCE(lead, 0) - 1, 1), 99) AS INTEGER) AS step_down
FROM l
