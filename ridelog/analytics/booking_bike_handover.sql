WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
slots AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY bike_key, session_date ORDER BY rider_id, bike_id) = 1
)
SELECT seq, s.session_date AS previous_session, s.rider_id AS previous_rider_id, s.laps AS previous_laps
FROM calls c ASOF LEFT JOIN slots s ON s.bike_key = c.bike_key AND c.session_date > s.session_date
WHERE c.bike_id IS NOT NULL AND c.session_date IS NOT NULL
