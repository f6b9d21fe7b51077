SELECT *,
       max(laps) OVER (
           PARTITION BY rider_id ORDER BY session_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
       ) AS previous_best
FROM sessions WHERE laps IS NOT NULL
QUALIFY previous_best IS NULL OR laps > previous_best
