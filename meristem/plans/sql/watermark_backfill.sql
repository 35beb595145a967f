SELECT row_no, r.order_id, delivery AS seen_run,
       CASE
           WHEN f.row_no IS NULL THEN 'unreadable'
           WHEN f.order_date IS NULL THEN 'undated'
           ELSE 'late'
       END AS reason,
       f.row_no IS NOT NULL AS recovered, f.order_date, f.recognized_revenue
FROM raw_orders r
JOIN deliveries ON r.received_at >= opens AND r.received_at < closes
LEFT JOIN fct_order f USING (row_no)
WHERE row_no NOT IN (SELECT row_no FROM watermark_incremental_load)
