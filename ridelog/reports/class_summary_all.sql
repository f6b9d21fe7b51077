SELECT riders.rider_id, count(session_date) AS sessions, coalesce(min(laps), 0) AS min_laps,
       coalesce(max(laps), 0) AS max_laps, coalesce(trunc(avg(laps)), 0)::INT AS avg_laps
FROM riders FULL JOIN sessions USING (rider_id)
GROUP BY 1
