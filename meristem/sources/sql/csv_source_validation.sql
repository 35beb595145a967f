WITH headers AS (
    SELECT file_id, dataset,
           list_transform(
               string_split(regexp_extract(csv_text, '^\x{feff}?(?:\r?\n)*([^\r\n]*)', 1), ','),
               lambda name: regexp_replace(name, '^"(.*)"$', '\1')
           ) AS names,
           CASE dataset
               WHEN 'customers'
                   THEN ['customer_id', 'signup_date', 'acquisition_channel', 'country', 'plan']
               WHEN 'orders'
                   THEN ['order_id', 'customer_id', 'order_date', 'order_status', 'amount']
               WHEN 'marketing_events'
                   THEN ['event_id', 'customer_id', 'event_date', 'event_type', 'channel']
           END AS required
    FROM landing_files
)
SELECT file_id, dataset,
       CASE WHEN absent IS NULL THEN 'unknown_dataset' WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status,
       nullif(array_to_string(list_sort(absent), ','), '') AS missing_columns
FROM (
    SELECT *, list_filter(required, lambda name: NOT list_contains(names, name)) AS absent
    FROM headers
)
