SELECT group_value AS signup_month, * EXCLUDE (channel, group_by, group_value)
FROM metric_repeat_purchase
WHERE channel = 'referral' AND group_by = 'signup_month'
ORDER BY signup_month NULLS LAST
