SELECT DISTINCT row_no, event_date AS activation_date, order_id, customer_id, order_date, amount,
       CAST(order_date - event_date AS INTEGER) AS days_after
FROM purchase_rows
JOIN fct_marketing_event USING (customer_id)
WHERE is_activation AND order_date BETWEEN event_date AND event_date + 7
