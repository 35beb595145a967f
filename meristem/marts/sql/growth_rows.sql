SELECT date, received_at,
       CASE WHEN dataset = 'customers' THEN customer_id END AS signed_up,
       CASE WHEN dataset = 'marketing_events' AND kind = 'activation' THEN customer_id END
           AS activated,
       CASE WHEN dataset = 'orders' AND kind = 'completed' THEN record_id END AS completed,
       CASE WHEN dataset = 'orders' AND kind = 'completed' THEN amount END AS amount
FROM calendar_dense
LEFT JOIN staged_records ON record_date = date
