WITH step_1 AS (
    SELECT *, (SELECT min(event_date) FROM fct_marketing_event e
               WHERE is_activation AND e.customer_id = c.customer_id
                 AND event_date >= signup_date) AS activated_on
    FROM cohort_members c
), step_2 AS (
    SELECT *, (SELECT min(order_date) FROM dated_purchase_rows p
               WHERE p.customer_id = c.customer_id AND order_date >= activated_on) AS purchased_on
    FROM step_1 c
), step_3 AS (
    SELECT *, (SELECT min(order_date) FROM dated_purchase_rows p
               WHERE p.customer_id = c.customer_id AND order_date > purchased_on) AS repeated_on
    FROM step_2 c
)
SELECT acquisition_channel, signup_month, count(*) AS signed_up, count(activated_on) AS activated,
       count(purchased_on) AS purchased, count(repeated_on) AS repeated
FROM step_3
GROUP BY acquisition_channel, signup_month
