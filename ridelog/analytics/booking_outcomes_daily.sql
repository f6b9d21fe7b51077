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
),
judged AS (
    SELECT *,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN seq > min(seq) OVER (PARTITION BY bike_key, session_date, refusal) OR EXISTS (
                    FROM sessions s
                    WHERE s.session_date = c.session_date AND lower(rtrim(s.bike_id, ' ')) = c.bike_key
                ) THEN -6
                ELSE 0 END AS return_code
    FROM screened c
),
days AS (
    SELECT sent_at::DATE AS sent_day, return_code, count(*) AS requests,
           count(DISTINCT rider_id) AS rider_count
    FROM judged GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY sent_day) AS day_share FROM days
