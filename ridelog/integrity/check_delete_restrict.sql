SELECT 'classes' AS table_name, c.class_id AS parent_id, count(*) AS child_rows
FROM classes c JOIN riders r ON lower(rtrim(r.class_id, ' ')) = lower(rtrim(c.class_id, ' '))
GROUP BY ALL
UNION ALL
SELECT 'riders', rider_id::VARCHAR, count(*) FROM riders JOIN sessions USING (rider_id) GROUP BY ALL
UNION ALL
SELECT 'bikes', b.bike_id, count(*)
FROM bikes b JOIN sessions s ON lower(rtrim(s.bike_id, ' ')) = lower(rtrim(b.bike_id, ' '))
GROUP BY ALL
