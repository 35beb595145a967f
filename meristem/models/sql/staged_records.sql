SELECT 'customers' AS dataset, customer_id AS record_id, customer_id, signup_date AS record_date,
       NULL AS kind, NULL AS amount, received_at
FROM stg_customers
UNION ALL
SELECT 'orders', order_id, customer_id, order_date, order_status, amount, received_at
FROM stg_orders
UNION ALL
SELECT 'marketing_events', event_id, customer_id, event_date, event_type, NULL, received_at
FROM stg_marketing_events
