WITH grid AS (
    SELECT customer_id, signup_month, signup_date,
           unnest(range(date_diff('month', signup_date,
                                  (SELECT max(order_date) FROM dated_purchase_rows)) + 1)) AS step
    FROM cohort_members
)
SELECT signup_month, CAST(step AS INTEGER) AS month_offset,
       count(DISTINCT g.customer_id) AS cohort_size,
       count(DISTINCT p.customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate
FROM grid g
LEFT JOIN dated_purchase_rows p
    ON p.customer_id = g.customer_id
   AND order_month = strftime(signup_date + to_months(step), '%Y-%m')
GROUP BY signup_month, step
