WITH bad_riders AS (
    SELECT rider_id,
           CASE WHEN length(rtrim(name, ' ')) <= 4 THEN 'short_name' ELSE 'unknown_class' END AS reason
    FROM riders
    WHERE length(rtrim(name, ' ')) <= 4 OR (
        class_id IS NOT NULL
        AND lower(rtrim(class_id, ' ')) NOT IN (SELECT lower(rtrim(class_id, ' ')) FROM classes)
    )
),
bad_bikes AS (
    SELECT bike_id, 'bad_id' AS reason FROM bikes
    WHERE NOT regexp_full_match(rtrim(bike_id, ' '), '[0-9]{3}[HYShys]-[APap]')
),
judged_sessions AS (
    SELECT session_date, rider_id, bike_id,
           CASE WHEN session_date <= TIMESTAMP '2017-09-01' THEN 'too_early'
                WHEN laps < 10 THEN 'low_laps'
                WHEN rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
                WHEN lower(rtrim(bike_id, ' ')) NOT IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes)
                    THEN 'unknown_bike'
                WHEN rider_id IN (SELECT rider_id FROM bad_riders) THEN 'rider_quarantined'
                WHEN lower(rtrim(bike_id, ' ')) IN (SELECT lower(rtrim(bike_id, ' ')) FROM bad_bikes)
                    THEN 'bike_quarantined' END AS reason
    FROM sessions
)
SELECT table_name, rider_id, bike_id, session_date, reason
FROM (
    SELECT 'riders' AS table_name, * FROM bad_riders
    UNION ALL BY NAME SELECT 'bikes' AS table_name, * FROM bad_bikes
    UNION ALL BY NAME SELECT 'sessions' AS table_name, * FROM judged_sessions WHERE reason IS NOT NULL
)
