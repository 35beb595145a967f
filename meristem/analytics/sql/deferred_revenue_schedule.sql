WITH sales AS (
    SELECT order_date, sum(paid) AS paid FROM purchase_rows WHERE order_date IS NOT NULL GROUP BY 1
), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date) + 29,
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sales
)
SELECT strftime(month, '%Y-%m') AS service_month,
       CAST(sum(if(order_date >= month, paid, 0)) AS DECIMAL(28, 2)) AS billed,
       CAST(sum(paid * (days_after - days_before)) AS DOUBLE) / 30 AS earned,
       CAST(sum(paid * (30 - days_after)) AS DOUBLE) / 30 AS deferred
FROM (
    SELECT *, least(greatest(month - order_date, 0), 30) AS days_before,
           least(last_day(month) - order_date + 1, 30) AS days_after
    FROM months
    JOIN sales ON order_date <= last_day(month)
)
GROUP BY month
