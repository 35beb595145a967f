WITH weekly AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', date) AS DATE) AS week FROM active_days
), states AS (
    SELECT coalesce(now.week, before.week + 7) AS week_start,
           now.week IS NOT NULL AS is_active, before.week IS NOT NULL AS was_active,
           now.week = min(now.week) OVER (PARTITION BY now.customer_id) AS is_first
    FROM weekly now
    FULL JOIN weekly before ON before.customer_id = now.customer_id AND before.week + 7 = now.week
)
SELECT week_start,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (NOT is_first AND NOT was_active) AS resurrected,
       count(*) FILTER (was_active AND NOT is_active) AS churned
FROM (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM weekly
)
LEFT JOIN states USING (week_start)
GROUP BY week_start
