SELECT customer_id, signup_date, acquisition_channel, country, plan,
       strftime(signup_date, '%Y-%m') AS signup_month,
       coalesce(plan = 'pro', false) AS is_pro
FROM stg_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
