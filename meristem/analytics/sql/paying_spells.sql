WITH gaps AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM dated_purchase_rows
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 45)
                  OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
    FROM gaps
)
SELECT customer_id, CAST(spell AS INTEGER) AS spell_no, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(*) AS purchases,
       CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue
FROM numbered
GROUP BY customer_id, spell
