SELECT DISTINCT event_id, customer_id, event_date, event_type, channel FROM stg_marketing_events
