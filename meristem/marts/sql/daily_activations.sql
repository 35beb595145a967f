SELECT date, activated_customers
FROM mart_daily_growth
WHERE date IN (SELECT event_date FROM fct_marketing_event WHERE is_activation)
