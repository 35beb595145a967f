SELECT acquisition_channel, signup_month, horizon_days,
       count(DISTINCT c.customer_id) AS customers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(revenue AS DOUBLE) / customers AS revenue_per_customer
FROM (SELECT *, unnest([30, 90, 180, 365]) AS horizon_days FROM cohort_members) c
LEFT JOIN dated_purchase_rows p
    ON p.customer_id = c.customer_id
   AND order_date BETWEEN signup_date AND signup_date + horizon_days - 1
WHERE signup_date + horizon_days - 1 <= (SELECT max(order_date) FROM dated_purchase_rows)
GROUP BY acquisition_channel, signup_month, horizon_days
