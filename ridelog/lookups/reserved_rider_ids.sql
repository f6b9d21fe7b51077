SELECT seq,
       (SELECT coalesce(max(rider_id), 9) FROM riders) + row_number() OVER (ORDER BY seq) AS rider_id
FROM rider_requests
