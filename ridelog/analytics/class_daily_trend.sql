WITH busy AS (
    SELECT class_id, session_date::DATE AS session_day, count(*) AS sessions
    FROM sessions JOIN riders USING (rider_id) JOIN classes USING (class_id)
    WHERE session_date > TIMESTAMP '2017-09-01' AND session_date < TIMESTAMP '2021-09-01'
    GROUP BY ALL
),
calendar AS (
    SELECT class_id,
           unnest(generate_series(min(session_day), max(session_day), INTERVAL 1 DAY))::DATE AS session_day
    FROM busy GROUP BY 1
)
SELECT class_id, session_day, coalesce(sessions, 0) AS session_count,
       sum(session_count) OVER (days ROWS 6 PRECEDING) / 7 AS mean_7d,
       sum(session_count) OVER days::BIGINT AS running_total
FROM calendar LEFT JOIN busy USING (class_id, session_day)
WINDOW days AS (PARTITION BY class_id ORDER BY session_day)
