SELECT file_id, dataset, received_at,
       first(file_id) OVER (PARTITION BY dataset, csv_text ORDER BY received_at, file_id)
           AS original_file_id
FROM landing_files
QUALIFY file_id <> original_file_id
