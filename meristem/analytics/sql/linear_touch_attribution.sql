SELECT order_month, channel, sum(share) AS attributed_orders,
       sum(share * paid) AS attributed_revenue
FROM (
    SELECT order_month, channel, paid, 1 / count(*) OVER (PARTITION BY row_no) AS share
    FROM purchase_rows p
    LEFT JOIN distinct_touches t
        ON t.customer_id = p.customer_id AND event_date BETWEEN order_date - 30 AND order_date
    WHERE order_date IS NOT NULL
)
GROUP BY order_month, channel
