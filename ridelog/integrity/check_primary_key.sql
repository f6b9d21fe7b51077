WITH stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
staged AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM session_imports),
counted AS (
    SELECT import_id, count(*) OVER same_key AS staged_copies,
           (
               SELECT count(*) FROM stored o
               WHERE o.session_date = s.session_date AND o.rider_id = s.rider_id
                 AND o.bike_key = s.bike_key
           ) AS stored_copies,
           min(import_id) OVER same_key AS first_import_id
    FROM staged s
    WHERE session_date IS NOT NULL AND rider_id IS NOT NULL AND bike_id IS NOT NULL
    WINDOW same_key AS (PARTITION BY session_date, rider_id, bike_key)
)
SELECT * FROM counted WHERE staged_copies + stored_copies > 1
