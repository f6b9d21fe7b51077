WITH staged AS (
    SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM session_imports
    WHERE session_date IS NOT NULL AND rider_id IS NOT NULL AND bike_id IS NOT NULL
    QUALIFY import_id = max(import_id) OVER (PARTITION BY session_date, rider_id, bike_key)
),
stored AS (
    SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions
    QUALIFY bike_id = min(bike_id) OVER (PARTITION BY session_date, rider_id, bike_key)
),
compared AS (
    SELECT session_date::DATE AS session_day,
           CASE WHEN o.bike_id IS NULL THEN 'staged' WHEN n.bike_id IS NULL THEN 'stored'
                WHEN n.laps IS NOT DISTINCT FROM o.laps THEN 'same' ELSE 'other' END AS finding
    FROM staged n FULL JOIN stored o USING (session_date, rider_id, bike_key)
)
SELECT session_day,
       count(*) FILTER (finding = 'staged') AS only_staged,
       count(*) FILTER (finding = 'stored') AS only_stored,
       count(*) FILTER (finding = 'same') AS same_laps,
       count(*) FILTER (finding = 'other') AS other_laps
FROM compared GROUP BY 1
