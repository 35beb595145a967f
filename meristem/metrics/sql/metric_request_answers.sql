SELECT request_id,
       CASE
           WHEN coalesce(r.metric, '') NOT IN (
               'revenue_by_channel', 'customers_by_channel', 'activation_rate',
               'repeat_purchase_rate'
           ) THEN 'unsupported_metric'
           WHEN coalesce(r.group_by, '') NOT IN (
               'overall',
               if(r.metric = 'repeat_purchase_rate', 'signup_month', 'acquisition_channel')
           ) THEN 'unsupported_grouping'
           WHEN r.channel NOT IN ('all', 'organic', 'paid_search', 'paid_social', 'referral')
               THEN 'unsupported_channel'
           ELSE 'ok'
       END AS status,
       group_value, measure, measure_value
FROM metric_requests r
LEFT JOIN metric_figures f
    ON f.metric = r.metric AND f.group_by = r.group_by AND f.channel = coalesce(r.channel, 'all')
