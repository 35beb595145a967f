SELECT *, violations = 0 AS passed,
       coalesce(check_no = min(check_no) FILTER (violations > 0) OVER (), false) AS stops_run
FROM (
    SELECT 1 AS check_no, 'customer_id_unique' AS check_name,
           count(*) - count(DISTINCT [customer_id]) AS violations
    FROM dim_customer
    UNION ALL SELECT 2, 'order_id_unique', count(*) - count(DISTINCT [order_id]) FROM fct_order
    UNION ALL
    SELECT 3, 'event_id_unique', count(*) - count(DISTINCT [event_id]) FROM fct_marketing_event
    UNION ALL SELECT 4, 'customer_id_not_null', count(*) - count(customer_id) FROM dim_customer
    UNION ALL SELECT 5, 'signup_date_not_null', count(*) - count(signup_date) FROM dim_customer
    UNION ALL SELECT 6, 'amount_non_negative', count(*) FILTER (amount < 0) FROM fct_order
)
ORDER BY check_no
