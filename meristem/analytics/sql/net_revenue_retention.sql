WITH spending AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, sum(paid) AS spend
    FROM dated_purchase_rows
    GROUP BY ALL
    HAVING spend > 0
)
SELECT acquisition_channel, strftime(before.month + INTERVAL 1 YEAR, '%Y-%m') AS order_month,
       count(*) AS customers, count(now.spend) AS retained_customers,
       CAST(sum(before.spend) AS DECIMAL(28, 2)) AS starting_revenue,
       sum(coalesce(now.spend, 0)) / CAST(starting_revenue AS DOUBLE) AS net_retention,
       sum(least(coalesce(now.spend, 0), before.spend)) / CAST(starting_revenue AS DOUBLE)
           AS gross_retention
FROM spending before
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN spending now
    ON now.customer_id = before.customer_id AND now.month = before.month + INTERVAL 1 YEAR
WHERE before.month + INTERVAL 1 YEAR <= (SELECT max(order_date) FROM dated_purchase_rows)
GROUP BY acquisition_channel, order_month
