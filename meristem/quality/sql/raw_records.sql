SELECT *,
       CASE
           WHEN regexp_full_match(record_date,
                                  '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND record_date >= '0001'
           THEN TRY_CAST(record_date AS TIMESTAMP)
       END AS moment
FROM (
    SELECT 'customers' AS dataset, customer_id AS record_id, customer_id,
           'signup_date' AS date_column, signup_date AS record_date, NULL AS amount
    FROM raw_customers
    UNION ALL
    SELECT 'orders', order_id, customer_id, 'order_date', order_date, amount FROM raw_orders
    UNION ALL
    SELECT 'marketing_events', event_id, customer_id, 'event_date', event_date, NULL
    FROM raw_marketing_events
)
