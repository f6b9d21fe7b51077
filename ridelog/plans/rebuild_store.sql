SELECT 'classes' AS table_name, count(*) AS rows_before, 3::BIGINT AS rows_after,
       NULL::BIGINT AS next_id
FROM classes
UNION ALL SELECT 'bikes', count(*), 120, NULL FROM bikes
UNION ALL SELECT 'riders', count(*), 0, 10 FROM riders
UNION ALL SELECT 'sessions', count(*), 0, NULL FROM sessions
