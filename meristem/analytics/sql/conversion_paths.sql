WITH first_days AS (
    SELECT customer_id, order_date, sum(paid) AS revenue
    FROM dated_purchase_rows
    GROUP BY customer_id, order_date
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
), steps AS (
    SELECT f.customer_id, revenue, event_date, channel,
           lag(channel, 1, '') OVER (PARTITION BY f.customer_id ORDER BY event_date, channel)
               <> channel AS is_change
    FROM first_days f
    LEFT JOIN distinct_touches t
        ON t.customer_id = f.customer_id AND event_date BETWEEN order_date - 30 AND order_date
), paths AS (
    SELECT string_agg(channel, ' > ' ORDER BY event_date, channel) FILTER (is_change) AS listed,
           count(channel) AS touches, revenue
    FROM steps
    GROUP BY customer_id, revenue
)
SELECT coalesce(listed, '') AS path, count(*) AS buyers, avg(touches) AS mean_touches,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS first_day_revenue
FROM paths
GROUP BY path
