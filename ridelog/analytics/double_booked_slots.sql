SELECT min(bike_id) AS bike_id, session_date, count(DISTINCT rider_id) AS rider_count,
       min(rider_id) AS first_rider_id, max(rider_id) AS last_rider_id
FROM sessions
GROUP BY lower(rtrim(sessions.bike_id, ' ')), session_date
HAVING rider_count > 1
