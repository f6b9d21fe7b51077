WITH selected AS (
    SELECT DISTINCT r.* FROM riders r JOIN report_requests q USING (rider_id)
    WHERE report = 'info' AND lower(rtrim(q.class_id[:6], ' ')) = lower(rtrim(r.class_id, ' '))
),
theirs AS (SELECT * FROM sessions SEMI JOIN selected USING (rider_id))
SELECT 'riders' AS result_set, * FROM selected
UNION ALL BY NAME SELECT 'sessions' AS result_set, * FROM theirs
UNION ALL BY NAME
SELECT DISTINCT 'bikes' AS result_set, rider_id, bike_id, stable_date FROM theirs JOIN bikes USING (bike_id)
