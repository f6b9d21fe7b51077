SELECT seq, rider_id, count(session_date) AS sessions, coalesce(min(laps), 0) AS min_laps,
       coalesce(max(laps), 0) AS max_laps, coalesce(trunc(avg(laps)), 0)::INT AS avg_laps
FROM report_requests q JOIN riders USING (rider_id) LEFT JOIN sessions USING (rider_id)
WHERE report = 'summary' AND q.class_id IS NULL
GROUP BY 1, 2
