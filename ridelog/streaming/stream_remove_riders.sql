WITH accounts AS (
    SELECT rider_id, count(session_date) AS session_count
    FROM riders LEFT JOIN sessions USING (rider_id) GROUP BY 1
)
SELECT rider_id, min(seq) AS removed_seq, session_count AS sessions_deleted
FROM rider_removals JOIN accounts USING (rider_id)
WHERE force_delete OR session_count = 0
GROUP BY ALL
