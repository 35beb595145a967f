WITH editions AS (
    SELECT date, edition,
           CAST(count(DISTINCT signed_up) AS DECIMAL(28, 2)) AS new_customers,
           CAST(count(DISTINCT activated) AS DECIMAL(28, 2)) AS activated_customers,
           CAST(count(DISTINCT completed) AS DECIMAL(28, 2)) AS completed_orders,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS gross_revenue
    FROM (SELECT *, unnest(['earlier', 'current']) AS edition FROM growth_rows)
    WHERE date < DATE '2025-10-01' AND (edition = 'current' OR received_at < TIMESTAMP '2025-10-01')
    GROUP BY date, edition
)
SELECT date, measure,
       coalesce(max(figure) FILTER (edition = 'earlier'), 0) AS earlier_value,
       max(figure) FILTER (edition = 'current') AS current_value,
       CAST(current_value - earlier_value AS DECIMAL(28, 2)) AS difference
FROM (UNPIVOT editions ON COLUMNS(* EXCLUDE (date, edition)) INTO NAME measure VALUE figure)
GROUP BY date, measure
HAVING current_value <> earlier_value
