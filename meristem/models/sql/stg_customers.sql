SELECT row_no, customer_id, TRY_CAST(left(signup_date, 10) AS DATE) AS signup_date,
       lower(regexp_replace(acquisition_channel,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'))
           AS acquisition_channel,
       upper(regexp_replace(country,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS country,
       lower(regexp_replace(plan,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS plan,
       received_at
FROM raw_customers
WHERE (signup_date IS NULL
       OR regexp_full_match(signup_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND TRY_CAST(left(signup_date, 10) AS DATE) >= DATE '0001-01-01')
