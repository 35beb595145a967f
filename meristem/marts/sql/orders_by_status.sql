SELECT order_status, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
FROM stg_orders
GROUP BY order_status
