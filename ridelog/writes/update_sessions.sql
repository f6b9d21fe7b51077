WITH targets AS (
    SELECT session_date, rider_id, lower(rtrim(bike_id, ' ')) AS bike_key, bike_id, laps AS stored_laps
    FROM sessions
    QUALIFY bike_id = min(bike_id) OVER (PARTITION BY session_date, rider_id, bike_key)
),
calls AS (
    SELECT DISTINCT seq, session_date, rider_id, lower(rtrim(bike_id[:6], ' ')) AS bike_key, laps
    FROM lap_requests
),
stretches AS (
    SELECT *,
           count(*) FILTER (laps IS NULL) OVER (
               PARTITION BY session_date, rider_id, bike_key ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS erasures
    FROM calls LEFT JOIN targets USING (session_date, rider_id, bike_key)
),
met AS (
    SELECT *,
           greatest(
               CASE WHEN erasures = 0 THEN stored_laps END,
               max(laps) FILTER (laps >= 10) OVER (
                   PARTITION BY session_date, rider_id, bike_key, erasures ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               )
           ) AS current_laps
    FROM stretches
)
SELECT seq,
       CASE WHEN rider_id IS NULL THEN -1
            WHEN bike_key IS NULL THEN -2
            WHEN session_date IS NULL THEN -3
            WHEN bike_id IS NULL THEN -4
            WHEN laps < current_laps THEN -5
            WHEN laps < 10 THEN -100
            ELSE 0 END AS return_code,
       'SPUpdateSession:' || CASE return_code
           WHEN -1 THEN 'Error - RiderID can''t be NULL'
           WHEN -2 THEN 'Error - BikeID can''t be NULL'
           WHEN -3 THEN 'Error - SessionDate can''t be NULL'
           WHEN -4 THEN 'Error - Session doesn''t exist'
           WHEN -5 THEN 'Error - Input Laps is less than existing'
           WHEN -100 THEN 'Error - Constraint [CHK_Sessions_Laps] violated'
           ELSE 'OK' END AS message
FROM met
