WITH calls AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM session_requests),
reports AS (SELECT DISTINCT *, lower(rtrim(bike_id[:6], ' ')) AS bike_key FROM lap_requests)
SELECT c.seq, count(r.seq) AS lap_reports, min(r.sent_at) AS first_report_at, max(r.laps) AS max_laps
FROM calls c LEFT JOIN reports r
    ON r.rider_id = c.rider_id AND r.session_date = c.session_date AND r.bike_key = c.bike_key
   AND r.sent_at BETWEEN c.session_date AND c.session_date + INTERVAL 6 HOUR
WHERE c.rider_id IS NOT NULL AND c.bike_id IS NOT NULL AND c.session_date IS NOT NULL
GROUP BY 1
