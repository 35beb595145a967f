SELECT *, purchasers / nullif(customers, 0) AS purchase_rate,
       repeat_purchasers / nullif(purchasers, 0) AS repeat_purchase_rate
FROM (
    SELECT channel, 'signup_month' AS group_by, signup_month AS group_value,
           count(customer_id) AS customers,
           count(*) FILTER (bought > 0) AS purchasers,
           count(*) FILTER (bought > 1) AS repeat_purchasers
    FROM scoped_customers
    WHERE is_pro IS NOT NULL
    GROUP BY channel, signup_month
    UNION ALL
    SELECT channel, 'overall', NULL, NULL,
           count(*) FILTER (bought > 0), count(*) FILTER (bought > 1)
    FROM scoped_customers
    GROUP BY channel
)
