SELECT dataset, customer_id, count(*) AS row_count
FROM staged_records r
WHERE dataset <> 'customers'
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = r.customer_id)
GROUP BY dataset, customer_id
