SELECT CAST(r.received_at AS DATE) AS received_day,
       CASE
           WHEN o.row_no IS NULL THEN 'unreadable'
           WHEN o.order_id IS NULL OR o.customer_id IS NULL OR o.order_date IS NULL
                OR o.order_status IS NULL OR o.amount IS NULL THEN 'missing_value'
           WHEN o.amount < 0 THEN 'negative_amount'
           WHEN o.customer_id IN (SELECT customer_id FROM stg_customers) THEN 'accepted'
           ELSE 'unknown_customer'
       END AS outcome,
       count(*) AS row_count
FROM raw_orders r
LEFT JOIN stg_orders o ON o.row_no = r.row_no
GROUP BY received_day, outcome
