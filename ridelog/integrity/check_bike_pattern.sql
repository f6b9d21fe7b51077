SELECT table_name, bike_id, count(*) AS row_count
FROM (
    SELECT 'bikes' AS table_name, bike_id FROM bikes
    UNION ALL SELECT 'sessions', bike_id FROM sessions
    UNION ALL SELECT 'session_imports', bike_id FROM session_imports
)
WHERE NOT regexp_full_match(rtrim(bike_id, ' '), '[0-9]{3}[HYShys]-[APap]')
GROUP BY ALL
