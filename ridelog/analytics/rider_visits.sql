WITH breaks AS (
    SELECT *,
           session_date > lag(session_date) OVER (PARTITION BY rider_id ORDER BY session_date)
               + INTERVAL 2 HOUR AS opens
    FROM sessions
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rider_id ORDER BY session_date) AS visit
    FROM breaks
)
SELECT rider_id, min(session_date) AS visit_start, max(session_date) AS visit_end,
       count(*) AS session_count, count(DISTINCT bike_id) AS bike_count,
       coalesce(sum(laps), 0)::BIGINT AS total_laps
FROM numbered GROUP BY rider_id, visit
