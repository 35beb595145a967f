SELECT strftime(month_end, '%Y-%m') AS activity_month, count(*) AS active_customers,
       count(*) FILTER (days = 1) AS one_day_customers,
       count(*) FILTER (days >= 4) AS regular_customers,
       avg(days) AS mean_active_days, sum(days) / day(month_end) / count(*) AS stickiness
FROM (
    SELECT customer_id, last_day(date) AS month_end, count(*) AS days FROM active_days GROUP BY ALL
)
GROUP BY month_end
