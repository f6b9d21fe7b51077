WITH removed AS (
    SELECT rider_id FROM rider_removals SEMI JOIN riders USING (rider_id)
    WHERE force_delete OR rider_id NOT IN (SELECT rider_id FROM sessions)
)
SELECT 'riders' AS table_name, * FROM riders WHERE rider_id NOT IN (FROM removed)
UNION ALL BY NAME
SELECT 'sessions' AS table_name, * FROM sessions WHERE rider_id NOT IN (FROM removed)
