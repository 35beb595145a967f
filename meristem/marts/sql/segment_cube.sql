SELECT CAST(grouping(acquisition_channel, country, plan) AS INTEGER) AS rolled_up,
       acquisition_channel, country, plan,
       count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT p.customer_id) AS purchasing_customers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue,
       purchasing_customers / customers AS customer_conversion_rate,
       CAST(revenue AS DOUBLE) / customers AS revenue_per_customer
FROM dim_customer c
LEFT JOIN purchase_rows p ON p.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY CUBE (acquisition_channel, country, plan)
HAVING customers > 0
