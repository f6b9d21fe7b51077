SELECT rider_id, trunc(avg(laps))::INT AS avg_laps FROM sessions GROUP BY 1
