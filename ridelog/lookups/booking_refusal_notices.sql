WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
screened AS (
    SELECT *,
           CASE WHEN rider_id IS NULL THEN -1
                WHEN bike_id IS NULL THEN -2
                WHEN session_date < TIMESTAMP '2017-09-02' THEN -3
                WHEN rider_id NOT IN (SELECT rider_id FROM riders) THEN -4
                WHEN bike_key NOT IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes) THEN -5
                WHEN session_date IS NULL THEN -100 END AS refusal
    FROM calls
)
SELECT seq,
       'SPAddSession:' || CASE refusal
           WHEN -1 THEN 'Error - RiderID can''t be NULL'
           WHEN -2 THEN 'Error - BikeID can''t be NULL'
           WHEN -3 THEN 'Error - SessionDate [' || strftime(session_date, '%b ')
               || printf('%2d %04d', day(session_date), year(session_date)) || '] is too early'
           WHEN -4 THEN 'Error - RiderID [' || rider_id || '] does not exists'
           WHEN -5 THEN 'Error - BikeID [' || rpad(bike_id, 6, ' ') || '] does not exists'
           WHEN -100 THEN 'Error - Constraint [NN_Sessions_SessionDate] violated'
       END AS message
FROM screened WHERE refusal IS NOT NULL
