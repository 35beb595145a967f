SELECT row_no, order_id, customer_id, order_status, amount FROM stg_orders WHERE amount < 0
