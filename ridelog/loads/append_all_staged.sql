WITH stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
staged AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM session_imports),
keyed AS (
    SELECT *,
           count(*) OVER (PARTITION BY session_date, rider_id, bike_key) > 1 OR EXISTS (
               FROM stored o
               WHERE o.session_date = s.session_date AND o.rider_id = s.rider_id
                 AND o.bike_key = s.bike_key
           ) AS taken
    FROM staged s
),
counts AS (
    SELECT count(*) FILTER (session_date IS NULL) AS NN_Sessions_SessionDate,
           count(*) FILTER (rider_id IS NULL) AS NN_Sessions_RiderID,
           count(*) FILTER (bike_id IS NULL) AS NN_Sessions_BikeID,
           count(*) FILTER (length(rtrim(bike_id, ' ')) > 6) AS LEN_Sessions_BikeID,
           count(*) FILTER (session_date <= TIMESTAMP '2017-09-01') AS CHK_Sessions_SessionDate,
           count(*) FILTER (laps < 10) AS CHK_Sessions_Laps,
           count(*) FILTER (taken) AS PK_Sessions_SessionsDate_RiderID_BikeID,
           count(rider_id) FILTER (rider_id NOT IN (SELECT rider_id FROM riders)) AS FK_Sessions_Riders,
           count(bike_id) FILTER (bike_key NOT IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes))
               AS FK_Sessions_Bikes
    FROM keyed
)
SELECT rule_name, violations, sum(violations) OVER () = 0 AS inserted
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE violations)
