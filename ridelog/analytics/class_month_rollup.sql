SELECT ['month', 'class', NULL, 'all'][grouping(class_id, session_month) + 1] AS grain,
       class_id, session_month, count(*) AS session_count, count(DISTINCT rider_id) AS rider_count,
       coalesce(sum(laps), 0)::BIGINT AS total_laps, coalesce(trunc(avg(laps)), 0)::INT AS avg_laps
FROM (
    SELECT *, date_trunc('month', session_date)::DATE AS session_month
    FROM sessions LEFT JOIN riders USING (rider_id)
)
GROUP BY ROLLUP (class_id, session_month)
