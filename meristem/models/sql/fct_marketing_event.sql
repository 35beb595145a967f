SELECT *,
       coalesce(event_type = 'signup', false) AS is_signup,
       coalesce(event_type = 'activation', false) AS is_activation
FROM stg_marketing_events
