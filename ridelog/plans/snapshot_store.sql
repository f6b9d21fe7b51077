SELECT 'classes' AS table_name, * FROM classes
UNION ALL BY NAME SELECT 'riders' AS table_name, * FROM riders
UNION ALL BY NAME SELECT 'bikes' AS table_name, * FROM bikes
UNION ALL BY NAME SELECT 'sessions' AS table_name, * FROM sessions
UNION ALL BY NAME
SELECT 'next_rider_id' AS table_name, coalesce(max(rider_id) + 1, 10) AS rider_id FROM riders
