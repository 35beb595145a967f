WITH buyers AS (
    SELECT acquisition_channel, max(order_date) + 60 <= last_day AS left_us,
           CAST(least(max(order_date) + 60, last_day) - min(order_date) AS INTEGER) AS tenure_days
    FROM (SELECT *, max(order_date) OVER () AS last_day FROM dated_purchase_rows)
    JOIN dim_customer USING (customer_id)
    GROUP BY customer_id, acquisition_channel, last_day
), exits AS (
    SELECT acquisition_channel, tenure_days,
           CAST(sum(count(*)) OVER (PARTITION BY acquisition_channel ORDER BY tenure_days DESC)
                AS BIGINT) AS at_risk,
           count(*) FILTER (left_us) AS churned, count(*) FILTER (NOT left_us) AS censored
    FROM buyers
    GROUP BY acquisition_channel, tenure_days
)
SELECT *, product(1 - churned / at_risk)
              OVER (PARTITION BY acquisition_channel ORDER BY tenure_days) AS survival
FROM exits
