SELECT dataset, CAST(CAST(received_at AS DATE) - record_date AS INTEGER) AS lag_days,
       count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY dataset ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY dataset) AS cumulative_share
FROM staged_records
WHERE record_date IS NOT NULL
GROUP BY dataset, lag_days
