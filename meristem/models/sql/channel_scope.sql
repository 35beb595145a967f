SELECT dataset, record_id, customer_id, record_date
FROM staged_records
WHERE dataset <> 'customers'
  AND customer_id IN (SELECT customer_id FROM stg_customers WHERE acquisition_channel = 'referral')
UNION ALL
SELECT 'customers', customer_id, customer_id, signup_date
FROM stg_customers
WHERE acquisition_channel = 'referral'
