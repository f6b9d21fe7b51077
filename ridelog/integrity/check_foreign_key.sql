SELECT 'FK_Riders_Class' AS rule_name, rider_id, class_id, NULL::TIMESTAMP AS session_date,
       NULL::VARCHAR AS bike_id
FROM riders
WHERE class_id IS NOT NULL
  AND lower(rtrim(class_id, ' ')) NOT IN (SELECT lower(rtrim(class_id, ' ')) FROM classes)
UNION ALL
SELECT 'FK_Sessions_Riders', rider_id, NULL, session_date, bike_id FROM sessions
WHERE rider_id NOT IN (SELECT rider_id FROM riders)
UNION ALL
SELECT 'FK_Sessions_Bikes', rider_id, NULL, session_date, bike_id FROM sessions
WHERE lower(rtrim(bike_id, ' ')) NOT IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes)
