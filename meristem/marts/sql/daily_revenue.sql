SELECT date, completed_orders, gross_revenue
FROM mart_daily_growth
WHERE date IN (SELECT order_date FROM purchase_rows)
