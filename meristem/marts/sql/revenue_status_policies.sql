SELECT policy, strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (order_status IN ('completed', further)) AS recognized_rows,
       CAST(coalesce(sum(amount) FILTER (order_status IN ('completed', further)), 0)
            AS DECIMAL(28, 2)) AS recognized_revenue,
       count(*) FILTER (order_status = 'completed') AS completed_rows,
       CAST(coalesce(sum(amount) FILTER (order_status = further), 0) AS DECIMAL(28, 2))
           AS difference
FROM stg_orders,
     (VALUES ('standard', NULL), ('booked', 'pending'), ('charged', 'refunded')) p (policy, further)
GROUP BY ALL
