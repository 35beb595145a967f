UNPIVOT (
    SELECT metric, channel, group_by, group_value,
           CAST(COLUMNS(* EXCLUDE (metric, channel, group_by, group_value)) AS DOUBLE)
    FROM (
        SELECT 'revenue_by_channel' AS metric, * FROM metric_revenue
        UNION ALL BY NAME SELECT 'customers_by_channel' AS metric, * FROM metric_customers
        UNION ALL BY NAME SELECT 'activation_rate' AS metric, * FROM metric_activation
        UNION ALL BY NAME SELECT 'repeat_purchase_rate' AS metric, * FROM metric_repeat_purchase
    )
)
ON COLUMNS(* EXCLUDE (metric, channel, group_by, group_value))
INTO NAME measure VALUE measure_value
