SELECT *
FROM mart_daily_growth
LEFT JOIN (
    SELECT record_date AS date, max(delivery) AS last_delivery
    FROM staged_records JOIN deliveries ON received_at >= opens AND received_at < closes
    GROUP BY record_date
) USING (date)
ORDER BY date
