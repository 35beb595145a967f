SELECT dataset, record_id, customer_id, record_date
FROM raw_records
WHERE dataset = 'customers'
   OR dataset = 'orders' AND moment > TIMESTAMP '2025-10-01 00:00:00'
   OR dataset = 'marketing_events' AND moment > TIMESTAMP '2025-10-01 12:00:00'
