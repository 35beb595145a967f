SELECT last_day, channel, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, event_date + CAST(unnest(range(7)) AS INTEGER) AS last_day
    FROM stg_marketing_events
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
)
GROUP BY last_day, channel
