WITH closed AS (
    SELECT lower(rtrim(class_id[:6], ' ')) FROM class_removals
    INTERSECT SELECT lower(rtrim(class_id, ' ')) FROM classes
),
removed AS (SELECT rider_id FROM riders WHERE lower(rtrim(class_id, ' ')) IN (FROM closed))
SELECT 'classes' AS table_name, * FROM classes WHERE lower(rtrim(class_id, ' ')) NOT IN (FROM closed)
UNION ALL BY NAME
SELECT 'riders' AS table_name, * FROM riders WHERE rider_id NOT IN (FROM removed)
UNION ALL BY NAME
SELECT 'sessions' AS table_name, * FROM sessions WHERE rider_id NOT IN (FROM removed)
