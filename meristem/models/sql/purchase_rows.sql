SELECT *, coalesce(amount, 0) AS paid, strftime(order_date, '%Y-%m') AS order_month
FROM stg_orders
WHERE order_status = 'completed'
