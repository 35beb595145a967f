SELECT 'customers' AS dataset, signup_date AS date,
       unnest(['acquisition_channel', 'country', 'plan']) AS column_name,
       unnest([acquisition_channel, country, plan]) AS value
FROM stg_customers
UNION ALL
SELECT 'orders', order_date, 'order_status', order_status FROM stg_orders
UNION ALL
SELECT 'marketing_events', event_date, unnest(['event_type', 'channel']),
       unnest([event_type, channel])
FROM stg_marketing_events
