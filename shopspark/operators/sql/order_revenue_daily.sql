-- Orders and revenue per UTC day and currency.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, currency, COUNT(*) AS n_orders,
       CAST(SUM(total) AS DECIMAL(25, 4)) AS total
FROM store_orders WHERE created_at IS NOT NULL GROUP BY ALL
