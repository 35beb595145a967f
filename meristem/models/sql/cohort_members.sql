SELECT * FROM dim_customer WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
