SELECT date,
       count(DISTINCT signed_up) AS new_customers,
       count(DISTINCT activated) AS activated_customers,
       count(DISTINCT completed) AS completed_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS gross_revenue,
       nullif(activated_customers, 0) / nullif(new_customers, 0) AS activation_rate,
       CAST(sum(amount) AS DOUBLE) / nullif(completed_orders, 0) AS average_order_value
FROM calendar_observed
LEFT JOIN growth_rows USING (date)
GROUP BY date
ORDER BY date NULLS LAST
