SELECT session_date, rider_id, bike_id, laps, name, class_id, class_description, stable_date,
       date_trunc('month', session_date)::DATE AS session_month
FROM sessions
LEFT JOIN riders USING (rider_id) LEFT JOIN classes USING (class_id) LEFT JOIN bikes USING (bike_id)
