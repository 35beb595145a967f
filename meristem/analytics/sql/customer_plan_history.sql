SELECT customer_id, CAST(row_number() OVER history AS INTEGER) AS version_no, plan,
       received_at AS valid_from, lead(received_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    QUALIFY [plan] IS DISTINCT FROM
            lag([plan]) OVER (PARTITION BY customer_id ORDER BY received_at, row_no)
)
WINDOW history AS (PARTITION BY customer_id ORDER BY received_at, row_no)
