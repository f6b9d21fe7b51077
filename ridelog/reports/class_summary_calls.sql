WITH calls AS (
    SELECT *, lower(rtrim(class_id[:6], ' ')) AS class_key,
           CASE WHEN class_id IS NOT NULL
                     AND class_key NOT IN (SELECT lower(rtrim(class_id, ' ')) FROM classes) THEN -1
                WHEN rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders) THEN -2
                ELSE 0 END AS return_code
    FROM report_requests WHERE report = 'summary'
),
summary AS (
    SELECT riders.rider_id, lower(rtrim(class_id, ' ')) AS class_key, count(session_date) AS sessions
    FROM riders FULL JOIN sessions USING (rider_id) GROUP BY 1, 2
)
SELECT seq, return_code,
       'SPClassSummary:' || CASE return_code
           WHEN -1 THEN 'Error - ClassID [' || rpad(class_id, 6, ' ') || '] does not exists'
           WHEN -2 THEN 'Error - RiderID [' || c.rider_id || '] does not exists'
           ELSE 'OK' END AS message,
       count(s.sessions) AS result_rows, coalesce(sum(s.sessions), 0)::BIGINT AS session_count
FROM calls c LEFT JOIN summary s
    ON return_code = 0 AND (c.class_key IS NULL OR c.class_key = s.class_key)
   AND (c.rider_id IS NULL OR c.rider_id = s.rider_id)
GROUP BY 1, 2, 3
