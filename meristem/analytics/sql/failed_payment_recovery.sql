SELECT strftime(failed_on, '%Y-%m') AS failure_month, count(*) AS failures,
       count(wait) AS recovered, count(wait) / count(*) AS recovery_rate,
       avg(wait) AS mean_days_to_recover
FROM (
    SELECT f.order_date AS failed_on, min(p.order_date - f.order_date) AS wait
    FROM stg_orders f
    LEFT JOIN dated_purchase_rows p
        ON p.customer_id = f.customer_id AND p.order_date BETWEEN f.order_date AND f.order_date + 45
    WHERE f.order_status = 'failed' AND f.customer_id IS NOT NULL
      AND f.order_date + 45 <= (SELECT max(order_date) FROM dated_purchase_rows)
    GROUP BY f.customer_id, f.order_date
)
GROUP BY failure_month
