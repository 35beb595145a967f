SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS customers,
       CAST(sum(spend) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(sum(spend)) OVER (ORDER BY bucket) AS DOUBLE) / nullif(sum(sum(spend)) OVER (), 0)
           AS cumulative_share
FROM (
    SELECT sum(paid) AS spend,
           100 * (row_number() OVER (ORDER BY sum(paid) DESC) - 1) // count(*) OVER () + 1 AS bucket
    FROM purchase_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
GROUP BY bucket
