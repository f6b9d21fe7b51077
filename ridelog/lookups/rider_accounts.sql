SELECT rider_id, riders.rider_id IS NOT NULL AS registered, count(session_date) AS session_count
FROM riders FULL JOIN sessions USING (rider_id) GROUP BY 1, 2
