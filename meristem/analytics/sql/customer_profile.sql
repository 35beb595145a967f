SELECT customer_id, signup_date, acquisition_channel, plan,
       coalesce(completed, 0) AS completed_orders, coalesce(refunded, 0) AS refunded_orders,
       CAST(coalesce(spend, 0) AS DECIMAL(28, 2)) AS revenue, last_order_date,
       coalesce(event_ids, 0) AS events, first_activation_date, last_event_date, main_channel
FROM dim_customer
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) FILTER (is_completed) AS completed,
           count(DISTINCT order_id) FILTER (order_status = 'refunded') AS refunded,
           sum(recognized_revenue) AS spend,
           max(order_date) FILTER (is_completed) AS last_order_date
    FROM fct_order
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT event_id) AS event_ids,
           min(event_date) FILTER (is_activation) AS first_activation_date,
           max(event_date) AS last_event_date
    FROM fct_marketing_event
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, channel AS main_channel
    FROM fct_marketing_event
    WHERE channel IS NOT NULL
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
) USING (customer_id)
WHERE customer_id IS NOT NULL
