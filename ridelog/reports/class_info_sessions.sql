SELECT sessions.* FROM sessions JOIN riders USING (rider_id)
WHERE lower(rtrim(class_id, ' ')) = 'club_a'
