-- Prices at currency scale and as two-place display text.
SELECT sku, currency, price,
       CAST(CASE currency WHEN 'USD' THEN ROUND(price, 2) WHEN 'COP' THEN ROUND(price, 3) END AS DECIMAL(15, 4)) AS amount,
       CAST(CAST(ROUND(price, 2) AS DECIMAL(16, 2)) AS VARCHAR) AS display,
       currency IS DISTINCT FROM 'USD' AND currency IS DISTINCT FROM 'COP' AS bad_currency
FROM combinations
