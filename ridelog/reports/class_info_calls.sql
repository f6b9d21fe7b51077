WITH calls AS (
    SELECT seq, lower(rtrim(class_id[:6], ' ')) AS class_key, rider_id
    FROM report_requests WHERE report = 'info'
),
sizes AS (
    SELECT lower(rtrim(class_id, ' ')) AS class_key, rider_id, count(DISTINCT rider_id) AS rider_count,
           count(session_date) AS session_count, count(DISTINCT bikes.bike_id) AS bike_count
    FROM riders LEFT JOIN sessions USING (rider_id) LEFT JOIN bikes USING (bike_id)
    GROUP BY GROUPING SETS ((class_key), (class_key, rider_id))
)
SELECT seq, CASE WHEN c.class_key IS NULL THEN -1 ELSE 0 END AS return_code,
       CASE WHEN c.class_key IS NULL THEN 'SPClassInfo:Error - ClassID can''t be NULL'
            ELSE 'SPClassInfo:OK' END AS message,
       coalesce(rider_count, 0) AS rider_count, coalesce(session_count, 0) AS session_count,
       coalesce(bike_count, 0) AS bike_count
FROM calls c LEFT JOIN sizes s ON s.class_key = c.class_key AND s.rider_id IS NOT DISTINCT FROM c.rider_id
