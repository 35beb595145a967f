WITH signups AS (SELECT * FROM fct_marketing_event WHERE is_signup)
SELECT customer_id, 'no_signup_event' AS issue, acquisition_channel
FROM dim_customer ANTI JOIN signups USING (customer_id)
WHERE customer_id IS NOT NULL
UNION
SELECT customer_id, 'date_differs', acquisition_channel
FROM dim_customer JOIN signups USING (customer_id)
WHERE event_date <> signup_date
UNION
SELECT customer_id, 'channel_differs', acquisition_channel
FROM dim_customer JOIN signups USING (customer_id)
WHERE channel <> acquisition_channel
UNION
SELECT customer_id, 'order_before_signup', acquisition_channel
FROM dim_customer JOIN stg_orders USING (customer_id)
WHERE order_date < signup_date
