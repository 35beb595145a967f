SELECT *
FROM fct_order
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no DESC) = 1
