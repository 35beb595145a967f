SELECT event_id, customer_id, TRY_CAST(left(event_date, 10) AS DATE) AS event_date,
       lower(regexp_replace(event_type,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS event_type,
       lower(regexp_replace(channel,
             '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS channel,
       received_at
FROM raw_marketing_events
WHERE (event_date IS NULL
       OR regexp_full_match(event_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND TRY_CAST(left(event_date, 10) AS DATE) >= DATE '0001-01-01')
