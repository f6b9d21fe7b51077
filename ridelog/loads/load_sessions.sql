WITH fleet AS (SELECT lower(rtrim(bike_id, ' ')) AS bike_key, min(bike_id) AS spelling FROM bikes GROUP BY 1),
stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
staged AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM session_imports),
checked AS (
    SELECT s.*, spelling,
           CASE WHEN session_date IS NULL OR rider_id IS NULL OR bike_id IS NULL THEN 'required'
                WHEN length(rtrim(bike_id, ' ')) > 6 THEN 'too_wide'
                WHEN session_date <= TIMESTAMP '2017-09-01' THEN 'too_early'
                WHEN laps < 10 THEN 'low_laps'
                WHEN rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
                WHEN spelling IS NULL THEN 'unknown_bike'
                WHEN EXISTS (
                    FROM stored o
                    WHERE o.session_date = s.session_date AND o.rider_id = s.rider_id
                      AND o.bike_key = s.bike_key
                ) THEN 'duplicate_key' END AS fault
    FROM staged s LEFT JOIN fleet USING (bike_key)
),
judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN import_id > min(import_id) OVER (PARTITION BY session_date, rider_id, bike_key, fault)
                    THEN 'duplicate_key'
                ELSE 'loaded' END AS status
    FROM checked
)
SELECT import_id, status, CASE WHEN status = 'loaded' THEN spelling END AS stored_bike_id FROM judged
