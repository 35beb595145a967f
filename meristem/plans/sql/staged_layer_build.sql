SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
UNION ALL SELECT 'stg_marketing_events', count(*) FROM stg_marketing_events
UNION ALL
SELECT 'quarantine_customers', count(*) - (SELECT count(*) FROM stg_customers) FROM raw_customers
UNION ALL
SELECT 'quarantine_orders', count(*) - (SELECT count(*) FROM stg_orders) FROM raw_orders
UNION ALL
SELECT 'quarantine_marketing_events', count(*) - (SELECT count(*) FROM stg_marketing_events)
FROM raw_marketing_events
