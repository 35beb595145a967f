WITH counted AS (
    SELECT 'customers' AS dataset, (SELECT count(*) FROM raw_customers) AS source_rows,
           count(*) AS staged_rows, count(signup_date) AS dated_rows, NULL AS lost
    FROM stg_customers
    UNION ALL
    SELECT 'marketing_events', (SELECT count(*) FROM raw_marketing_events),
           count(*), count(event_date), NULL
    FROM stg_marketing_events
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*), count(order_date),
           (SELECT coalesce(sum(TRY_CAST(r.amount AS DECIMAL(18, 2))), 0)
            FROM raw_orders r ANTI JOIN stg_orders USING (row_no)
            WHERE regexp_full_match(r.amount, '-?\d{1,16}(\.\d\d?)?')
              AND regexp_full_match(lower(r.order_status),
                      '[\s\pZ\x0b\x1c-\x1f\x85]*completed[\s\pZ\x0b\x1c-\x1f\x85]*'))
    FROM stg_orders
)
SELECT dataset, source_rows, staged_rows, source_rows - staged_rows AS dropped_rows,
       staged_rows - dated_rows AS undated_rows, CAST(lost AS DECIMAL(28, 2)) AS dropped_revenue,
       source_rows = staged_rows AS passed
FROM counted
