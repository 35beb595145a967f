SELECT acquisition_channel, first_touch_channel, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY acquisition_channel) AS share
FROM (
    SELECT acquisition_channel, first(channel ORDER BY event_date, channel) AS first_touch_channel
    FROM cohort_members c
    LEFT JOIN distinct_touches t ON t.customer_id = c.customer_id AND event_date <= signup_date
    GROUP BY c.customer_id, acquisition_channel
)
GROUP BY acquisition_channel, first_touch_channel
