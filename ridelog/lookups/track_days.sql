SELECT session_date::DATE AS session_day, count(*) AS session_count,
       strftime(session_day, '%b ') || printf('%2d %04d', day(session_day), year(session_day)) AS day_label
FROM sessions GROUP BY 1
