SELECT DISTINCT seq, rider_id FROM session_requests ANTI JOIN riders USING (rider_id)
