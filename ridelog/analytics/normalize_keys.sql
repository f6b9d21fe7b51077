WITH typed AS (
    SELECT 'class' AS key_kind, class_id AS typed_id, seq FROM rider_requests
    UNION ALL SELECT 'bike', bike_id, seq FROM session_requests
),
known(kind, id) AS (SELECT 'class', class_id FROM classes UNION ALL SELECT 'bike', bike_id FROM bikes)
SELECT key_kind, typed_id, lower(rtrim(typed_id[:6], ' ')) AS match_key, min(id) AS stored_id,
       count(DISTINCT seq) AS requests
FROM typed LEFT JOIN known ON kind = key_kind AND lower(rtrim(id, ' ')) = lower(rtrim(typed_id[:6], ' '))
WHERE typed_id IS NOT NULL
GROUP BY ALL
