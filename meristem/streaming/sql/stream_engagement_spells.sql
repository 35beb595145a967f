WITH gaps AS (
    SELECT *,
           event_date - lag(event_date) OVER (PARTITION BY customer_id ORDER BY event_date) AS gap
    FROM stg_marketing_events
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 14) OVER (PARTITION BY customer_id ORDER BY event_date) AS spell
    FROM gaps
)
SELECT customer_id, min(event_date) AS first_day, max(event_date) AS last_day,
       count(*) AS event_rows
FROM numbered
GROUP BY customer_id, spell
