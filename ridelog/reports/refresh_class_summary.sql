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
updates AS (
    SELECT session_date, rider_id, bike_id, last(laps ORDER BY seq) AS new_laps, count(*) AS calls
    FROM accepted GROUP BY ALL
),
both_states AS (
    SELECT rider_id, laps AS was, CASE WHEN calls > 0 THEN new_laps ELSE laps END AS becomes
    FROM sessions LEFT JOIN updates USING (session_date, rider_id, bike_id)
),
figures AS (
    SELECT rider_id,
           coalesce(min(was), 0) AS old_min_laps, coalesce(max(was), 0) AS old_max_laps,
           coalesce(trunc(avg(was)), 0)::INT AS old_avg_laps,
           coalesce(min(becomes), 0) AS min_laps, coalesce(max(becomes), 0) AS max_laps,
           coalesce(trunc(avg(becomes)), 0)::INT AS avg_laps
    FROM both_states SEMI JOIN riders USING (rider_id) GROUP BY ALL
)
SELECT * FROM figures
WHERE old_min_laps <> min_laps OR old_max_laps <> max_laps OR old_avg_laps <> avg_laps
