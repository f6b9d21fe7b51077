SELECT 'classes' AS table_name, count(*) AS row_count FROM classes
UNION ALL SELECT 'bikes', count(*) FROM bikes
UNION ALL SELECT 'riders', count(*) FROM riders
UNION ALL SELECT 'sessions', count(*) FROM sessions
