SELECT c.row_no, c.customer_id, signup_date,
       min(order_date) AS first_order_date,
       count(p.row_no) AS completed_order_count,
       strftime(signup_date, '%Y-%m') AS signup_month,
       completed_order_count > 0 AS is_purchaser,
       completed_order_count > 1 AS is_repeat_purchaser
FROM stg_customers c
LEFT JOIN purchase_rows p ON p.customer_id = c.customer_id
GROUP BY c.row_no, c.customer_id, signup_date
