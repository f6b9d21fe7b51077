WITH fleet AS (SELECT lower(rtrim(bike_id, ' ')) AS bike_key, min(bike_id) AS spelling FROM bikes GROUP BY 1),
stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
booked AS (
    SELECT seq, session_date, rider_id, spelling AS bike_id, 10 AS laps
    FROM calls JOIN fleet USING (bike_key) ANTI JOIN stored USING (bike_key, session_date)
    WHERE session_date >= TIMESTAMP '2017-09-02' AND rider_id IN (SELECT rider_id FROM riders)
    QUALIFY seq = min(seq) OVER (PARTITION BY bike_key, session_date)
)
SELECT * FROM booked
