SELECT dataset, record_id, customer_id, record_date, acquisition_channel
FROM staged_records
LEFT JOIN dim_customer USING (customer_id)
WHERE dataset = 'orders' OR (dataset = 'marketing_events' AND kind = 'activation')
