WITH targets AS (
    SELECT session_date, rider_id, lower(rtrim(bike_id, ' ')) AS bike_key, bike_id, laps AS stored_laps
    FROM sessions
    QUALIFY bike_id = min(bike_id) OVER (PARTITION BY session_date, rider_id, bike_key)
),
calls AS (
    SELECT DISTINCT seq, session_date, rider_id, lower(rtrim(bike_id[:6], ' ')) AS bike_key, laps
    FROM lap_requests
),
stretches AS (
    SELECT *,
           count(*) FILTER (laps IS NULL) OVER (
               PARTITION BY session_date, rider_id, bike_key ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS erasures
    FROM calls LEFT JOIN targets USING (session_date, rider_id, bike_key)
),
met AS (
    SELECT *,
           greatest(
               CASE WHEN erasures = 0 THEN stored_laps END,
               max(laps) FILTER (laps >= 10) OVER (
                   PARTITION BY session_date, rider_id, bike_key, erasures ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               )
           ) AS current_laps
    FROM stretches
),
accepted AS (
    SELECT * FROM met WHERE bike_id IS NOT NULL AND (laps IS NULL OR laps >= greatest(10, current_laps))
),
corrections AS (SELECT * FROM accepted WHERE laps IS DISTINCT FROM current_laps),
versions AS (
    SELECT session_date, rider_id, bike_id, laps, seq AS from_seq FROM corrections
    UNION SELECT session_date, rider_id, bike_id, stored_laps, NULL FROM corrections
)
SELECT session_date, rider_id, bike_id, (row_number() OVER history - 1)::INT AS version_no, laps,
       from_seq, lead(from_seq) OVER history AS to_seq
FROM versions
WINDOW history AS (PARTITION BY session_date, rider_id, bike_id ORDER BY from_seq NULLS FIRST)
