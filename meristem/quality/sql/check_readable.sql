SELECT dataset, date_column AS column_name, record_date AS raw_value, count(*) AS row_count
FROM raw_records
WHERE record_date IS NOT NULL AND moment IS NULL
GROUP BY ALL
UNION ALL
SELECT dataset, 'amount', amount, count(*)
FROM raw_records
WHERE NOT regexp_full_match(amount, '-?\d{1,16}(\.\d\d?)?')
GROUP BY ALL
