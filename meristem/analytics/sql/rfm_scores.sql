SELECT *,
       CAST(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () + 1 AS INTEGER)
           AS recency_score,
       CAST(5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () + 1 AS INTEGER)
           AS frequency_score,
       CAST(5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () + 1 AS INTEGER)
           AS revenue_score
FROM (
    SELECT customer_id,
           CAST(max(max(order_date)) OVER () - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency, CAST(sum(paid) AS DECIMAL(28, 2)) AS revenue
    FROM dated_purchase_rows
    GROUP BY customer_id
)
