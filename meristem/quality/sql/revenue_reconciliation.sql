SELECT order_month, CAST(COLUMNS(* EXCLUDE (order_month)) AS DECIMAL(28, 2))
FROM (
    SELECT order_month,
           sum(paid) AS recognized_revenue,
           sum(if(c.customer_id IS NULL, paid, 0)) AS unknown_customer_revenue,
           sum(if(c.customer_id IS NOT NULL AND acquisition_channel IS NULL, paid, 0))
               AS no_channel_revenue,
           sum(if(acquisition_channel IS NOT NULL, paid, 0)) AS channel_revenue
    FROM purchase_rows p
    LEFT JOIN dim_customer c ON c.customer_id = p.customer_id
    GROUP BY order_month
)
