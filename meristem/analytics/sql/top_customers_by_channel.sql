SELECT acquisition_channel, order_month,
       CAST(row_number() OVER (grouped ORDER BY sum(paid) DESC, customer_id) AS INTEGER) AS place,
       customer_id, CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(paid) AS DOUBLE) / nullif(sum(sum(paid)) OVER grouped, 0) AS revenue_share
FROM dated_purchase_rows
JOIN dim_customer USING (customer_id)
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel, order_month, customer_id
WINDOW grouped AS (PARTITION BY acquisition_channel, order_month)
QUALIFY place <= 10
