WITH months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                           INTERVAL 1 MONTH)), '%Y-%m') AS order_month
    FROM dated_purchase_rows
), spending AS (
    SELECT customer_id, order_month, greatest(coalesce(sum(paid), 0), 0) AS spend
    FROM (SELECT DISTINCT customer_id, months.order_month FROM dated_purchase_rows, months)
    LEFT JOIN dated_purchase_rows USING (customer_id, order_month)
    GROUP BY customer_id, order_month
), compared AS (
    SELECT *, coalesce(lag(spend) OVER history, 0) AS previous,
           sum(spend) OVER history > spend AS paid_before
    FROM spending
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_month)
)
SELECT order_month, CAST(COLUMNS(* EXCLUDE (order_month)) AS DECIMAL(28, 2))
FROM (
    SELECT order_month,
           sum(previous) AS opening,
           sum(if(previous = 0 AND NOT paid_before, spend, 0)) AS new_revenue,
           sum(if(previous = 0 AND paid_before, spend, 0)) AS reactivation,
           sum(if(previous > 0 AND spend > previous, spend - previous, 0)) AS expansion,
           sum(if(spend > 0 AND spend < previous, previous - spend, 0)) AS contraction,
           sum(if(spend = 0, previous, 0)) AS churn,
           sum(spend) AS closing
    FROM compared
    GROUP BY order_month
)
