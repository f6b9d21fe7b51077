WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions)
SELECT seq, session_date, bike_key FROM calls SEMI JOIN stored USING (session_date, bike_key)
