SELECT *, null_rows = 0 AS passed
FROM (
    SELECT 'customers' AS dataset,
           unnest(['customer_id', 'signup_date', 'acquisition_channel', 'country', 'plan'])
               AS column_name,
           count(*) AS row_count,
           count(*) - unnest([count(customer_id), count(signup_date), count(acquisition_channel),
                              count(country), count(plan)]) AS null_rows
    FROM stg_customers
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'customer_id', 'order_date', 'order_status', 'amount']),
           count(*),
           count(*) - unnest([count(order_id), count(customer_id), count(order_date),
                              count(order_status), count(amount)])
    FROM stg_orders
    UNION ALL
    SELECT 'marketing_events',
           unnest(['event_id', 'customer_id', 'event_date', 'event_type', 'channel']),
           count(*),
           count(*) - unnest([count(event_id), count(customer_id), count(event_date),
                              count(event_type), count(channel)])
    FROM stg_marketing_events
)
