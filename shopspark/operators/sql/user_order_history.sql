-- Orders per user and currency.
SELECT user_id, currency, COUNT(*) AS n_orders, CAST(SUM(total) AS DECIMAL(25, 4)) AS total,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM store_orders GROUP BY ALL
