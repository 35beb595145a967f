SELECT date, new_customers
FROM mart_daily_growth
WHERE date IN (SELECT signup_date FROM stg_customers)
