SELECT CAST(purchase_no AS INTEGER) AS purchase_no, count(*) AS customers, count(gap) AS continued,
       continued / customers AS continuation_rate, avg(gap) AS mean_gap_days,
       CAST(list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS INTEGER) AS median_gap_days
FROM (
    SELECT row_number() OVER history AS purchase_no,
           lead(order_date) OVER history - order_date AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM dated_purchase_rows)
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
)
GROUP BY purchase_no
