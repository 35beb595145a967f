WITH mixes AS (
    SELECT dataset, column_name, date_trunc('month', date) AS start, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, date_trunc('month', date))
               AS share
    FROM category_values
    WHERE date IS NOT NULL
    GROUP BY dataset, column_name, date_trunc('month', date), value
)
SELECT dataset, column_name, strftime(start, '%Y-%m') AS month,
       CAST(sum(n) AS BIGINT) AS row_count, 1 - sum(least(share, earlier)) AS drift,
       first(value ORDER BY share - earlier DESC, value NULLS FIRST) FILTER (share > earlier)
           AS rising_value
FROM (
    SELECT now.*, sum(if(was.value IS NOT DISTINCT FROM now.value, was.share, 0)) AS earlier
    FROM mixes now
    JOIN mixes was ON was.column_name = now.column_name AND was.start = now.start - INTERVAL 1 MONTH
    GROUP BY ALL
)
GROUP BY dataset, column_name, start
