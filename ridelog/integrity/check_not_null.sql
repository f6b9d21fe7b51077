SELECT import_id, 'session_date' AS column_name, batch_id FROM session_imports WHERE session_date IS NULL
UNION ALL SELECT import_id, 'rider_id', batch_id FROM session_imports WHERE rider_id IS NULL
UNION ALL SELECT import_id, 'bike_id', batch_id FROM session_imports WHERE bike_id IS NULL
