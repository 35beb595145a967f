SELECT order_month, plan, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue
FROM (
    SELECT *
    FROM dated_purchase_rows
    JOIN customer_plan_history USING (customer_id)
    WHERE version_no = 1 OR CAST(valid_from AS DATE) <= order_date
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY version_no DESC) = 1
)
GROUP BY order_month, plan
