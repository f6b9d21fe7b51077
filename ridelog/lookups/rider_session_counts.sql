SELECT rider_id, count(session_date) AS session_count
FROM riders LEFT JOIN sessions USING (rider_id) GROUP BY 1
