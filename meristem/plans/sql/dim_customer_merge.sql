SELECT c.*, first_delivery
FROM dim_customer c
JOIN (
    SELECT customer_id, min(delivery) AS first_delivery
    FROM stg_customers JOIN deliveries ON received_at >= opens AND received_at < closes
    GROUP BY customer_id
) seen ON seen.customer_id IS NOT DISTINCT FROM c.customer_id
