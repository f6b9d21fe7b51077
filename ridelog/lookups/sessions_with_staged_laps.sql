WITH latest AS (
    SELECT * FROM session_imports
    QUALIFY import_id = max(import_id) OVER (PARTITION BY session_date, rider_id, bike_id)
)
SELECT session_date, rider_id, bike_id, CASE WHEN import_id IS NULL THEN s.laps ELSE n.laps END AS laps
FROM sessions s LEFT JOIN latest n USING (session_date, rider_id, bike_id)
