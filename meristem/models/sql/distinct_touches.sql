SELECT DISTINCT customer_id, event_date, channel
FROM stg_marketing_events
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND channel <> ''
