SELECT dataset, record_id AS key_value, count(*) AS row_count
FROM staged_records
GROUP BY dataset, record_id
HAVING count(*) > 1
