SELECT signup_month,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (is_purchaser) AS purchasers,
       count(*) FILTER (is_repeat_purchaser) AS repeat_purchasers,
       purchasers / nullif(customers, 0) AS purchase_rate,
       repeat_purchasers / nullif(purchasers, 0) AS repeat_purchase_rate
FROM customer_purchase_behavior
GROUP BY signup_month
ORDER BY signup_month NULLS LAST
