WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
breaks AS (
    SELECT *,
           sent_at > lag(sent_at) OVER (PARTITION BY rider_id, bike_key, session_date ORDER BY sent_at)
               + INTERVAL 5 MINUTE AS opens
    FROM calls
    WHERE rider_id IS NOT NULL AND bike_id IS NOT NULL AND session_date IS NOT NULL
      AND sent_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY rider_id, bike_key, session_date ORDER BY sent_at)
               AS burst
    FROM breaks
)
SELECT rider_id, bike_key, session_date, min(sent_at) AS burst_start, max(sent_at) AS burst_end,
       count(*) AS requests
FROM numbered GROUP BY rider_id, bike_key, session_date, burst
HAVING requests >= 3
