WITH ids AS (
    SELECT n, printf('%03d', n // 6) || ['H-A', 'H-P', 'Y-A', 'Y-P', 'S-A', 'S-P'][n % 6 + 1] AS bike_id
    FROM range(6000) AS ordinals(n)
)
SELECT bike_id, (n + 1)::INT AS ordinal, (n // 6)::INT AS bike_number,
       bike_id[4] AS brand, bike_id[6] AS time_code,
       lower(bike_id) IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes) AS in_fleet
FROM ids
