WITH targets AS (
    SELECT session_date, rider_id, lower(rtrim(bike_id, ' ')) AS bike_key, bike_id, laps AS stored_laps
    FROM sessions
    QUALIFY bike_id = min(bike_id) OVER (PARTITION BY session_date, rider_id, bike_key)
),
calls AS (
    SELECT DISTINCT seq, session_date, rider_id, lower(rtrim(bike_id[:6], ' ')) AS bike_key, laps
    FROM lap_requests
)
SELECT seq, laps, stored_laps FROM calls JOIN targets USING (session_date, rider_id, bike_key)
WHERE laps < stored_laps
