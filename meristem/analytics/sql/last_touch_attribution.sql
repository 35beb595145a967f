SELECT row_no, order_id, order_date, amount, event_date AS touch_date, channel AS touch_channel
FROM purchase_rows p
LEFT JOIN (SELECT * FROM stg_marketing_events WHERE channel <> '') e
    ON e.customer_id = p.customer_id AND event_date BETWEEN order_date - 30 AND order_date
QUALIFY row_number()
            OVER (PARTITION BY row_no ORDER BY event_date DESC, e.received_at DESC, channel) = 1
