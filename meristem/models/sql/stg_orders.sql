SELECT row_no, order_id, customer_id, TRY_CAST(left(order_date, 10) AS DATE) AS order_date,
       lower(regexp_replace(order_status,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS order_status,
       TRY_CAST(amount AS DECIMAL(18, 2)) AS amount, note, received_at
FROM raw_orders
WHERE (order_date IS NULL
       OR regexp_full_match(order_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND TRY_CAST(left(order_date, 10) AS DATE) >= DATE '0001-01-01')
  AND (amount IS NULL OR regexp_full_match(amount, '-?\d{1,16}(\.\d\d?)?'))
