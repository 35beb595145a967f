WITH waits AS (
    SELECT acquisition_channel, if(dataset = 'orders', 'purchase', 'activation') AS milestone,
           CAST(min(record_date - signup_date) AS INTEGER) AS wait
    FROM cohort_members
    JOIN staged_records USING (customer_id)
    WHERE record_date >= signup_date
      AND dataset || ' ' || kind IN ('orders completed', 'marketing_events activation')
    GROUP BY customer_id, acquisition_channel, milestone
)
SELECT acquisition_channel, milestone, count(*) AS customers, avg(wait) AS mean_days,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days
FROM waits
GROUP BY acquisition_channel, milestone
