SELECT c.date, count(DISTINCT customer_id) AS active_customers
FROM calendar_dense c
LEFT JOIN active_days a ON a.date BETWEEN c.date - 29 AND c.date
GROUP BY c.date
