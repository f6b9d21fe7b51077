WITH members AS (
    SELECT c.class_id, rider_id
    FROM classes c JOIN riders r ON lower(rtrim(r.class_id, ' ')) = lower(rtrim(c.class_id, ' '))
),
fleet AS (SELECT bike_id, count(*) AS all_sessions FROM bikes JOIN sessions USING (bike_id) GROUP BY 1),
used AS (
    SELECT class_id, bike_id, count(*) AS sessions, sum(laps) AS laps
    FROM members JOIN sessions USING (rider_id) GROUP BY ALL
)
SELECT c.class_id, (SELECT count(*) FROM members m WHERE m.class_id = c.class_id) AS rider_count,
       coalesce(sum(sessions), 0)::BIGINT AS session_count, coalesce(sum(laps), 0)::BIGINT AS total_laps,
       count(all_sessions) AS bikes_used, count(*) FILTER (sessions = all_sessions) AS bikes_left_unused
FROM classes c LEFT JOIN used USING (class_id) LEFT JOIN fleet USING (bike_id)
GROUP BY 1
