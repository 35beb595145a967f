-- The limit is tested in whole cents: (x - mean)^2 > 9 variance, with all divisors multiplied out.
-- The squares fit into 128 bits for daily figures of up to about 10^14.
WITH figures AS (
    SELECT date,
           unnest(['new_customers', 'activated_customers', 'completed_orders', 'gross_revenue'])
               AS measure,
           CAST(unnest([new_customers, activated_customers, completed_orders, gross_revenue])
                AS DECIMAL(28, 2)) AS observed
    FROM mart_daily_growth
), judged AS (
    SELECT *, count(*) OVER baseline AS days, sum(cents) OVER baseline AS total,
           sum(cents * cents) OVER baseline AS squares
    FROM (SELECT *, CAST(observed * 100 AS HUGEINT) AS cents FROM figures)
    WINDOW baseline AS (
        PARTITION BY measure ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT date, measure, observed, total / 2800 AS baseline_mean,
       sqrt((28 * squares - total * total) / (28 * 27)) / 100 AS baseline_stddev,
       if(28 * cents > total, 'high', 'low') AS direction
FROM judged
WHERE days = 28
  AND 27 * (28 * cents - total) * (28 * cents - total) > 9 * 28 * (28 * squares - total * total)
