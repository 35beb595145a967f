SELECT grain, CAST(date_trunc(grain, date) AS DATE) AS period_start,
       count(DISTINCT signed_up) AS new_customers,
       count(DISTINCT activated) AS activated_customers,
       count(DISTINCT completed) AS completed_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS gross_revenue,
       activated_customers / nullif(new_customers, 0) AS activation_rate,
       CAST(gross_revenue AS DOUBLE) / nullif(completed_orders, 0) AS average_order_value
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM growth_rows)
GROUP BY grain, period_start
