WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 30 MINUTE, sent_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE])
               AS window_start
    FROM (SELECT DISTINCT * FROM session_requests WHERE sent_at IS NOT NULL)
)
SELECT window_start, class_id, count(*) AS requests,
       count(*) FILTER (session_date::DATE = sent_at::DATE) AS same_day
FROM placed LEFT JOIN riders USING (rider_id)
GROUP BY ALL
