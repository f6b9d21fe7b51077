SELECT seq, rider_id, count(session_date) AS sessions, coalesce(min(laps), 0) AS min_laps,
       coalesce(max(laps), 0) AS max_laps, coalesce(trunc(avg(laps)), 0)::INT AS avg_laps
FROM report_requests q JOIN riders r USING (rider_id) LEFT JOIN sessions USING (rider_id)
WHERE report = 'summary' AND lower(rtrim(q.class_id[:6], ' ')) = lower(rtrim(r.class_id, ' '))
  AND lower(rtrim(r.class_id, ' ')) IN (SELECT lower(rtrim(class_id, ' ')) FROM classes)
GROUP BY 1, 2
