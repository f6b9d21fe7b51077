WITH candidates AS (
    SELECT n, printf('%03d', n // 6) || ['H-A', 'H-P', 'Y-A', 'Y-P', 'S-A', 'S-P'][n % 6 + 1] AS bike_id
    FROM range(120) AS ordinals(n)
),
stop AS (
    SELECT coalesce(min(n), 120) FROM candidates
    WHERE lower(bike_id) IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes)
),
fleet AS (
    SELECT bike_id, stable_date, false AS added FROM bikes
    UNION ALL SELECT bike_id, DATE '2021-09-01', true FROM candidates WHERE n < (FROM stop)
)
SELECT *,
       CASE WHEN (FROM stop) < 120 THEN -1 ELSE 0 END AS return_code,
       CASE WHEN (FROM stop) < 120 THEN 'SPPopulateBikes:Error - BikeID already exists'
            ELSE 'SPPopulateBikes:OK' END AS message
FROM fleet
