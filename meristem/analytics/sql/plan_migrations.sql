SELECT strftime(valid_from, '%Y-%m') AS change_month, from_plan, plan AS to_plan,
       count(*) AS changes, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lag(plan) OVER (PARTITION BY customer_id ORDER BY version_no) AS from_plan
    FROM customer_plan_history
)
WHERE version_no > 1
GROUP BY ALL
