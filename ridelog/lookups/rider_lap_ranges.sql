SELECT rider_id, min(laps) AS min_laps, max(laps) AS max_laps FROM sessions GROUP BY 1
