SELECT *,
       CAST(CASE WHEN order_status = 'completed' THEN amount ELSE 0 END AS DECIMAL(18, 2))
           AS recognized_revenue,
       coalesce(order_status = 'completed', false) AS is_completed
FROM stg_orders
