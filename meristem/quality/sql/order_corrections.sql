SELECT versions[1].order_status AS first_status, versions[-1].order_status AS final_status,
       count(*) AS orders, CAST(sum(len(versions) - 1) AS BIGINT) AS later_rows,
       avg(days) AS mean_days_to_final,
       CAST(sum(shown - coalesce(versions[-1].recognized_revenue, 0)) AS DECIMAL(28, 2))
           AS overstated_revenue
FROM (
    SELECT list(o ORDER BY row_no) AS versions, coalesce(sum(recognized_revenue), 0) AS shown,
           date_diff('day', min(received_at), max(received_at)) AS days
    FROM fct_order o
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) > 1
)
GROUP BY first_status, final_status
