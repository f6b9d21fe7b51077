WITH accounts AS (
    SELECT rider_id, count(session_date) AS session_count
    FROM riders LEFT JOIN sessions USING (rider_id) GROUP BY 1
),
judged AS (
    SELECT seq, rider_id, session_count,
           CASE WHEN rider_id IS NULL THEN -1
                WHEN session_count IS NULL OR bool_or(force_delete OR session_count = 0) OVER (
                    PARTITION BY rider_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ) THEN -2
                WHEN session_count > 0 AND NOT force_delete THEN -3
                WHEN session_count > 0 AND force_delete IS NULL THEN -100
                ELSE 0 END AS return_code
    FROM rider_removals LEFT JOIN accounts USING (rider_id)
)
SELECT seq, return_code,
       'SPRemoveRider:' || CASE return_code
           WHEN -1 THEN 'Error - RiderID can''t be NULL'
           WHEN -2 THEN 'Error - RiderID [' || rider_id || '] does not exists'
           WHEN -3 THEN 'Error - RiderID [' || rider_id || '] exists in Sessions'
           WHEN -100 THEN 'Error - Constraint [FK_Sessions_Riders] violated'
           ELSE 'OK' END AS message,
       CASE WHEN return_code = 0 THEN session_count ELSE 0 END AS sessions_deleted
FROM judged
