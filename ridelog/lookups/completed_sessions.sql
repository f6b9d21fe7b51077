SELECT * FROM sessions
WHERE session_date > TIMESTAMP '2017-09-01' AND session_date < TIMESTAMP '2021-09-01' AND laps >= 10
