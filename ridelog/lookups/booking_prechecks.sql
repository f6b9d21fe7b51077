WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
screened AS (
    SELECT *,
           CASE WHEN rider_id IS NULL THEN -1
                WHEN bike_id IS NULL THEN -2
                WHEN session_date < TIMESTAMP '2017-09-02' THEN -3
                WHEN rider_id NOT IN (SELECT rider_id FROM riders) THEN -4
                WHEN bike_key NOT IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes) THEN -5
                WHEN session_date IS NULL THEN -100 END AS refusal
    FROM calls
)
SELECT seq, refusal AS refusal_code FROM screened
