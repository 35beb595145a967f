WITH spellings AS (
    SELECT DISTINCT customer_id, dataset = 'customers' AS is_known,
           lower(regexp_replace(customer_id,
                 '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) AS loose
    FROM staged_records
)
SELECT orphan.customer_id, min(known.customer_id) AS suggested_customer_id, row_count
FROM (SELECT customer_id, CAST(sum(row_count) AS BIGINT) AS row_count
      FROM check_references GROUP BY customer_id) orphan
JOIN spellings own ON own.customer_id = orphan.customer_id
JOIN spellings known ON known.is_known AND known.loose = own.loose
GROUP BY orphan.customer_id, row_count
HAVING count(*) = 1
