SELECT customer_id, count(*) AS completed_order_count, count(*) > 1 AS is_repeat_purchaser,
       CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue, min(order_date) AS first_order_date,
       list(order_date ORDER BY order_date NULLS LAST)[2] AS second_order_date,
       max(order_date) AS last_order_date
FROM purchase_rows
WHERE customer_id IS NOT NULL
GROUP BY customer_id
