WITH accounts AS (
    SELECT rider_id, count(session_date) AS session_count
    FROM riders LEFT JOIN sessions USING (rider_id) GROUP BY 1
),
judged AS (
    SELECT seq, rider_id,
           CASE WHEN rider_id IS NULL THEN -1
                WHEN session_count > 0 THEN -3
                WHEN session_count = 0 AND seq = min(seq) OVER (PARTITION BY rider_id) THEN 0
                ELSE -2 END AS return_code
    FROM rider_removals LEFT JOIN accounts USING (rider_id)
)
SELECT seq, return_code,
       'SPRemoveRider:' || CASE return_code
           WHEN -1 THEN 'Error - RiderID can''t be NULL'
           WHEN -2 THEN 'Error - RiderID [' || rider_id || '] does not exists'
           WHEN -3 THEN 'Error - RiderID [' || rider_id || '] exists in Sessions'
           ELSE 'OK' END AS message
FROM judged
