WITH known AS (
    SELECT lower(rtrim(class_id, ' ')) AS class_key, min(class_id) AS spelling FROM classes GROUP BY 1
),
judged AS (
    SELECT seq, name[:50] AS name, rpad(class_id, 6, ' ') AS typed, spelling,
           CASE WHEN name IS NULL THEN -1
                WHEN spelling IS NULL THEN -2
                WHEN length(rtrim(name[:50], ' ')) <= 4 THEN -100 END AS refusal
    FROM rider_requests LEFT JOIN known ON class_key = lower(rtrim(class_id[:6], ' '))
)
SELECT seq,
       coalesce(
           refusal,
           (SELECT coalesce(max(rider_id), 9) FROM riders)
               + row_number() OVER (PARTITION BY refusal ORDER BY seq)
       ) AS return_code,
       'SPAddRider:' || CASE refusal
           WHEN -1 THEN 'Error - Name can''t be NULL'
           WHEN -2 THEN 'Error - ClassID [' || typed || '] does not exists'
           WHEN -100 THEN 'Error - Constraint [CHK_Riders_Name] violated'
           ELSE 'OK' END AS message,
       CASE WHEN refusal IS NULL THEN name END AS name,
       CASE WHEN refusal IS NULL THEN spelling END AS class_id
FROM judged
