SELECT event_date AS date,
       count(DISTINCT customer_id) FILTER (CAST(received_at AS DATE) <= event_date + 3)
           AS activated_customers,
       count(*) FILTER (CAST(received_at AS DATE) > event_date + 3) AS late_rows
FROM fct_marketing_event
WHERE is_activation AND customer_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_date
