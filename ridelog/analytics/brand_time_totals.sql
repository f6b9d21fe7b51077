WITH labelled AS (
    SELECT bike_id, regexp_full_match(rtrim(bike_id, ' '), '[0-9]{3}[HYShys]-[APap]') AS valid,
           CASE WHEN valid THEN upper(bike_id[4]) ELSE 'other' END AS letter,
           CASE WHEN valid THEN upper(bike_id[6]) ELSE 'other' END AS code
    FROM bikes
)
SELECT coalesce(letter, 'all') AS brand, coalesce(code, 'all') AS time_code,
       count(DISTINCT bike_id) AS bike_count, count(session_date) AS session_count,
       count(*) FILTER (hour(session_date) < 12) AS morning_sessions,
       coalesce(sum(laps), 0)::BIGINT AS total_laps
FROM labelled LEFT JOIN sessions USING (bike_id)
GROUP BY CUBE (letter, code)
