WITH sales AS (
    SELECT acquisition_channel, date_trunc('month', order_date) AS month,
           count(DISTINCT customer_id) AS buyers, count(*) / buyers AS frequency,
           avg(paid) AS worth, sum(paid) AS takings
    FROM dated_purchase_rows LEFT JOIN dim_customer USING (customer_id)
    GROUP BY acquisition_channel, month
), grid AS (
    SELECT acquisition_channel AS channel,
           unnest(generate_series(min(month), (SELECT max(month) FROM sales), INTERVAL 1 MONTH))
               AS opens
    FROM sales
    GROUP BY acquisition_channel
)
SELECT channel AS acquisition_channel, strftime(opens, '%Y-%m') AS order_month,
       CAST(coalesce(b.takings, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(revenue - coalesce(a.takings, 0) AS DECIMAL(28, 2)) AS change,
       coalesce((b.buyers - a.buyers) * a.frequency * a.worth, change) AS buyer_effect,
       coalesce(b.buyers * (b.frequency - a.frequency) * a.worth, 0) AS frequency_effect,
       coalesce(b.buyers * b.frequency * (b.worth - a.worth), 0) AS order_value_effect
FROM grid
LEFT JOIN sales a
    ON a.acquisition_channel IS NOT DISTINCT FROM channel AND a.month = opens - INTERVAL 1 MONTH
LEFT JOIN sales b ON b.acquisition_channel IS NOT DISTINCT FROM channel AND b.month = opens
