WITH fleet AS (SELECT lower(rtrim(bike_id, ' ')) AS bike_key, min(bike_id) AS spelling FROM bikes GROUP BY 1),
stored AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM sessions),
staged AS (SELECT *, lower(rtrim(bike_id, ' ')) AS bike_key FROM session_imports),
latest AS (
    SELECT * FROM staged JOIN fleet USING (bike_key)
    WHERE session_date > TIMESTAMP '2017-09-01' AND coalesce(laps, 10) >= 10
      AND length(rtrim(bike_id, ' ')) <= 6 AND rider_id IN (SELECT rider_id FROM riders)
    QUALIFY import_id = max(import_id) OVER (PARTITION BY session_date, rider_id, bike_key)
)
SELECT session_date, rider_id, coalesce(o.bike_id, n.spelling) AS bike_id,
       CASE WHEN n.import_id IS NULL THEN o.laps ELSE n.laps END AS laps,
       CASE WHEN o.bike_id IS NULL THEN 'inserted'
            WHEN n.import_id IS NOT NULL AND n.laps IS DISTINCT FROM o.laps THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM stored o FULL JOIN latest n USING (session_date, rider_id, bike_key)
