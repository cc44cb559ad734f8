-- Provider order ids held by two or more orders.
SELECT payment_provider, order_id, COUNT(*) AS n_rows, list(id ORDER BY id) AS ids,
       COUNT(DISTINCT user_id) AS n_users, CAST(SUM(total) AS DECIMAL(25, 4)) AS total_sum
FROM store_orders GROUP BY ALL HAVING COUNT(*) >= 2
