SELECT sessions.* FROM sessions JOIN riders USING (rider_id) JOIN classes USING (class_id)
