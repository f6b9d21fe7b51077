WITH rides AS (
    SELECT rider_id, date_trunc('month', session_date)::DATE AS ride_month,
           min(ride_month) OVER (PARTITION BY rider_id) AS cohort_month
    FROM sessions SEMI JOIN riders USING (rider_id) WHERE session_date > TIMESTAMP '2017-09-01'
),
cohorts AS (SELECT cohort_month, count(DISTINCT rider_id) AS cohort_size FROM rides GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, ride_month)::INT AS months_since,
       count(DISTINCT rider_id) AS active_riders, cohort_size, active_riders / cohort_size AS retention
FROM rides JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
