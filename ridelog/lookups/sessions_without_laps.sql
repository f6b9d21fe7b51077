SELECT session_date, rider_id, bike_id FROM sessions WHERE laps IS NULL
