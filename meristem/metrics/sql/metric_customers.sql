SELECT channel, 'acquisition_channel' AS group_by, acquisition_channel AS group_value,
       count(customer_id) AS customers
FROM scoped_customers
WHERE acquisition_channel IS NOT NULL
GROUP BY channel, acquisition_channel
UNION ALL
SELECT channel, 'overall', NULL, count(customer_id) FROM scoped_customers GROUP BY channel
