SELECT bike_id, count(session_date) AS session_count, count(DISTINCT rider_id) AS rider_count,
       count(DISTINCT session_date::DATE) AS days_used, coalesce(sum(laps), 0)::BIGINT AS total_laps,
       count(*) FILTER (session_date::DATE < stable_date) AS before_stabled,
       max(session_date) AS last_session,
       first(rider_id ORDER BY session_date DESC, rider_id) AS last_rider_id
FROM bikes LEFT JOIN sessions USING (bike_id)
GROUP BY 1
