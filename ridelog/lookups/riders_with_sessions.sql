SELECT * FROM riders WHERE rider_id IN (SELECT rider_id FROM sessions)
