SELECT session_date, rider_id, bike_id, coalesce(laps, 0) AS laps FROM sessions
