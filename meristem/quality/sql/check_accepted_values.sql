SELECT dataset, column_name, value, count(*) AS row_count
FROM category_values
WHERE NOT CASE column_name
    WHEN 'acquisition_channel' THEN value IN ('organic', 'paid_search', 'paid_social', 'referral')
    WHEN 'order_status' THEN value IN ('completed', 'cancelled', 'refunded', 'pending', 'failed')
    WHEN 'event_type' THEN value IN ('signup', 'activation', 'ad_view', 'ad_click', 'site_visit',
                                     'pricing_view', 'email_open', 'email_click')
    WHEN 'channel' THEN value IN ('organic', 'paid_search', 'paid_social', 'referral', 'email')
END
GROUP BY ALL
