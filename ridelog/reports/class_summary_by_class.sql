SELECT rider_id, count(session_date) AS sessions, coalesce(min(laps), 0) AS min_laps,
       coalesce(max(laps), 0) AS max_laps, coalesce(trunc(avg(laps)), 0)::INT AS avg_laps
FROM riders LEFT JOIN sessions USING (rider_id)
WHERE lower(rtrim(class_id, ' ')) = 'club_a'
  AND 'club_a' IN (SELECT lower(rtrim(class_id, ' ')) FROM classes)
GROUP BY 1
