SELECT customer_id, order_date AS date FROM dated_purchase_rows
UNION
SELECT customer_id, event_date
FROM stg_marketing_events
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
