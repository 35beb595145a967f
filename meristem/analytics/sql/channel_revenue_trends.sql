WITH sales AS (
    SELECT acquisition_channel, order_date AS date, sum(paid) AS takings
    FROM dated_purchase_rows JOIN dim_customer USING (customer_id)
    WHERE acquisition_channel IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT acquisition_channel, date, CAST(coalesce(takings, 0) AS DECIMAL(28, 2)) AS revenue
    FROM (
        SELECT DISTINCT acquisition_channel, span.date
        FROM sales, (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))
                                 AS DATE) AS date
                     FROM sales) span
    )
    LEFT JOIN sales USING (acquisition_channel, date)
), totals AS (
    SELECT *,
           CAST(sum(revenue) OVER (series ROWS 6 PRECEDING) AS DECIMAL(28, 2)) AS revenue_7d,
           CAST(sum(revenue) OVER (series ROWS 27 PRECEDING) AS DECIMAL(28, 2)) AS revenue_28d,
           CAST(sum(revenue) OVER (PARTITION BY acquisition_channel, last_day(date) ORDER BY date)
                AS DECIMAL(28, 2)) AS month_to_date,
           CAST(sum(revenue) OVER series AS DECIMAL(28, 2)) AS running_total
    FROM days
    WINDOW series AS (PARTITION BY acquisition_channel ORDER BY date)
)
SELECT now.*,
       CAST(now.revenue_7d - before.revenue_7d AS DOUBLE) / nullif(before.revenue_7d, 0)
           AS weekly_growth
FROM totals now
LEFT JOIN totals before
    ON before.acquisition_channel = now.acquisition_channel AND before.date = now.date - 7
