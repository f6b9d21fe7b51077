SELECT * FROM sessions WHERE rider_id NOT IN (SELECT rider_id FROM riders WHERE class_id IS NULL)
