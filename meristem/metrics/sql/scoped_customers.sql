SELECT channel, c.*, coalesce(revenue, 0) AS spend, coalesce(bought, 0) AS bought,
       c.customer_id IN (SELECT customer_id FROM fct_marketing_event WHERE is_activation)
           AS activated
FROM (SELECT unnest(['all', 'organic', 'paid_search', 'paid_social', 'referral']) AS channel)
LEFT JOIN dim_customer c ON channel IN ('all', acquisition_channel)
LEFT JOIN (
    SELECT customer_id, sum(amount) AS revenue, count(*) AS bought
    FROM purchase_rows
    GROUP BY customer_id
) p ON p.customer_id = c.customer_id
