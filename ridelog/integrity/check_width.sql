WITH texts(table_name, row_id, column_name, value, max_length) AS (
    SELECT 'rider_requests', seq, 'name', name, 50 FROM rider_requests
    UNION SELECT 'rider_requests', seq, 'class_id', class_id, 6 FROM rider_requests
    UNION SELECT 'session_requests', seq, 'bike_id', bike_id, 6 FROM session_requests
    UNION SELECT 'session_imports', import_id, 'bike_id', bike_id, 6 FROM session_imports
)
SELECT table_name, row_id, column_name, length(rtrim(value, ' '))::INT AS text_length, max_length
FROM texts WHERE text_length > max_length
