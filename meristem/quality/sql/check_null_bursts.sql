WITH cells AS (
    SELECT 'customers' AS dataset, signup_date AS date,
           unnest(['customer_id', 'acquisition_channel', 'country', 'plan']) AS column_name,
           unnest([customer_id, acquisition_channel, country, plan]) AS cell
    FROM stg_customers
    UNION ALL
    SELECT 'orders', order_date, unnest(['order_id', 'customer_id', 'order_status', 'amount']),
           unnest([order_id, customer_id, order_status, CAST(amount AS VARCHAR)])
    FROM stg_orders
    UNION ALL
    SELECT 'marketing_events', event_date,
           unnest(['event_id', 'customer_id', 'event_type', 'channel']),
           unnest([event_id, customer_id, event_type, channel])
    FROM stg_marketing_events
), days AS (
    SELECT dataset, date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
           sum(null_rows) OVER whole / sum(row_count) OVER whole AS usual_share
    FROM cells
    WHERE date IS NOT NULL
    GROUP BY dataset, date, column_name
    WINDOW whole AS (PARTITION BY dataset, column_name)
)
SELECT * EXCLUDE (filled, expected)
FROM (SELECT *, row_count - null_rows AS filled, row_count * usual_share AS expected FROM days)
WHERE CASE
    WHEN null_rows <= expected THEN 0
    WHEN filled = 0 THEN null_rows * ln(null_rows / expected)
    ELSE null_rows * ln(null_rows / expected) + filled * ln(filled / (row_count - expected))
END > ln(1e6)
