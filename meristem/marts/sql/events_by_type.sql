SELECT event_type, count(DISTINCT event_id) AS events FROM stg_marketing_events GROUP BY event_type
