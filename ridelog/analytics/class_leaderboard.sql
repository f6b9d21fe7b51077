WITH totals AS (
    SELECT class_id, year(session_date)::INT AS session_year, rider_id,
           sum(laps)::BIGINT AS total_laps, count(*) AS session_count
    FROM sessions JOIN riders USING (rider_id) JOIN classes USING (class_id)
    WHERE laps IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY class_id, session_year ORDER BY total_laps DESC)::INT AS place
FROM totals QUALIFY place <= 10
