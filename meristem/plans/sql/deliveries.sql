SELECT *
FROM (VALUES
    (1, TIMESTAMP '-infinity', TIMESTAMP '2025-10-01 12:00:00'),
    (2, TIMESTAMP '2025-10-01 12:00:00', TIMESTAMP '2025-11-01 12:00:00'),
    (3, TIMESTAMP '2025-11-01 12:00:00', TIMESTAMP '2025-12-01 12:00:00'),
    (4, TIMESTAMP '2025-12-01 12:00:00', TIMESTAMP 'infinity')
) AS periods (delivery, opens, closes)
