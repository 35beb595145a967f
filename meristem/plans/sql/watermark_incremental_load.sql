-- A row is loaded by the first run that sees it or never, as the watermark only rises.
WITH arrivals AS (
    SELECT o.*, TRY_CAST(r.order_date AS TIMESTAMP) AS moment, delivery
    FROM stg_orders o
    JOIN raw_orders r USING (row_no)
    JOIN deliveries ON o.received_at >= opens AND o.received_at < closes
), watermarks AS (
    SELECT d.delivery, max(moment) AS watermark
    FROM deliveries d
    LEFT JOIN arrivals a ON a.delivery < d.delivery
    GROUP BY d.delivery
)
SELECT row_no, order_id, customer_id, order_date, order_status, amount, delivery AS load_run
FROM arrivals
JOIN watermarks USING (delivery)
WHERE watermark IS NULL OR moment > watermark
