SELECT channel,
       CASE grouping(acquisition_channel) WHEN 0 THEN 'acquisition_channel' ELSE 'overall' END
           AS group_by,
       acquisition_channel AS group_value,
       count(customer_id) FILTER (has_channel) AS signups,
       count(customer_id) FILTER (has_channel AND activated) AS activations,
       activations / nullif(signups, 0) AS activation_rate
FROM (SELECT *, acquisition_channel IS NOT NULL AS has_channel FROM scoped_customers)
GROUP BY channel, ROLLUP (acquisition_channel)
HAVING grouping(acquisition_channel) = 1 OR bool_or(has_channel)
