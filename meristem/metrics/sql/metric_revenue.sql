SELECT channel,
       CASE grouping(acquisition_channel) WHEN 0 THEN 'acquisition_channel' ELSE 'overall' END
           AS group_by,
       acquisition_channel AS group_value,
       CAST(coalesce(sum(spend) FILTER (has_channel), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(count(customer_id) FILTER (has_channel), 0)
           AS revenue_per_customer
FROM (SELECT *, acquisition_channel IS NOT NULL AS has_channel FROM scoped_customers)
GROUP BY channel, ROLLUP (acquisition_channel)
HAVING grouping(acquisition_channel) = 1 OR bool_or(has_channel)
