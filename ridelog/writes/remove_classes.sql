WITH calls AS (SELECT seq, lower(rtrim(class_id[:6], ' ')) AS class_key FROM class_removals),
sizes AS (
    SELECT lower(rtrim(class_id, ' ')) AS class_key, count(DISTINCT rider_id) AS rider_count,
           count(session_date) AS session_count
    FROM riders LEFT JOIN sessions USING (rider_id) GROUP BY 1
),
judged AS (
    SELECT *,
           CASE WHEN class_key IS NULL THEN -1
                WHEN class_key IN (SELECT lower(rtrim(class_id, ' ')) FROM classes)
                     AND seq = min(seq) OVER (PARTITION BY class_key) THEN 0
                ELSE -2 END AS return_code
    FROM calls
)
SELECT seq, return_code,
       'SPRemoveClass:' || CASE return_code
           WHEN -1 THEN 'Error - ClassID can''t be NULL'
           WHEN -2 THEN 'Error - ClassID doesn''t exists'
           ELSE 'OK' END AS message,
       coalesce(rider_count, 0) AS riders_deleted, coalesce(session_count, 0) AS sessions_deleted
FROM judged LEFT JOIN sizes ON sizes.class_key = judged.class_key AND return_code = 0
