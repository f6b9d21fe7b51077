SELECT DISTINCT bikes.*
FROM bikes JOIN sessions USING (bike_id) JOIN riders USING (rider_id) JOIN classes USING (class_id)
