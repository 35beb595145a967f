SELECT acquisition_channel,
       count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT order_id) AS completed_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT p.customer_id) AS purchasing_customers,
       purchasing_customers / nullif(customers, 0) AS customer_conversion_rate,
       CAST(revenue AS DOUBLE) / nullif(customers, 0) AS revenue_per_customer
FROM dim_customer c
LEFT JOIN purchase_rows p ON p.customer_id = c.customer_id
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
ORDER BY revenue DESC, acquisition_channel
