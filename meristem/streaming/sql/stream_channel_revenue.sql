SELECT order_date, acquisition_channel, count(*) AS purchases,
       CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue
FROM purchase_rows
LEFT JOIN dim_customer USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY order_date, acquisition_channel
