SELECT * FROM riders ANTI JOIN rider_removals USING (rider_id)
