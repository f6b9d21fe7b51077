WITH c AS (SELECT lower(rtrim(class_id, ' ')) AS id, count(*) OVER (PARTITION BY id) AS copies FROM classes),
b AS (SELECT *, lower(rtrim(bike_id, ' ')) AS id, count(*) OVER (PARTITION BY id) AS copies FROM bikes),
r AS (SELECT *, count(*) OVER (PARTITION BY rider_id) AS copies FROM riders),
s AS (
    SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key,
           count(*) OVER (PARTITION BY session_date, rider_id, bike_key) AS copies
    FROM sessions
),
findings(rule_name, table_name, rows_checked, violations) AS (
    SELECT 'PK_Class_ClassID', 'classes', count(*), count(*) FILTER (copies > 1) FROM c
    UNION ALL SELECT 'PK_Riders_RidersID', 'riders', count(*), count(*) FILTER (copies > 1) FROM r
    UNION ALL SELECT 'PK_Bikes_BikeID', 'bikes', count(*), count(*) FILTER (copies > 1) FROM b
    UNION ALL SELECT 'PK_Sessions_SessionsDate_RiderID_BikeID', 'sessions', count(*),
        count(*) FILTER (copies > 1) FROM s
    UNION ALL SELECT 'FK_Riders_Class', 'riders', count(*),
        count(class_id) FILTER (lower(rtrim(class_id, ' ')) NOT IN (SELECT id FROM c)) FROM r
    UNION ALL SELECT 'FK_Sessions_Riders', 'sessions', count(*),
        count(*) FILTER (rider_id NOT IN (SELECT rider_id FROM r)) FROM s
    UNION ALL SELECT 'FK_Sessions_Bikes', 'sessions', count(*),
        count(*) FILTER (bike_key NOT IN (SELECT id FROM b)) FROM s
    UNION ALL SELECT 'CHK_Riders_Name', 'riders', count(*),
        count(*) FILTER (length(rtrim(name, ' ')) <= 4) FROM r
    UNION ALL SELECT 'CHK_Bikes_BikeID', 'bikes', count(*),
        count(*) FILTER (NOT regexp_full_match(rtrim(bike_id, ' '), '[0-9]{3}[HYShys]-[APap]')) FROM b
    UNION ALL SELECT 'CHK_Sessions_SessionDate', 'sessions', count(*),
        count(*) FILTER (session_date <= TIMESTAMP '2017-09-01') FROM s
    UNION ALL SELECT 'CHK_Sessions_Laps', 'sessions', count(*), count(*) FILTER (laps < 10) FROM s
)
SELECT *, violations = 0 AS holds FROM findings
