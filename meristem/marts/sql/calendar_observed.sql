SELECT DISTINCT record_date AS date FROM staged_records
