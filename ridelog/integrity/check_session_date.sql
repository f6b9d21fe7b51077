SELECT * FROM sessions WHERE session_date <= TIMESTAMP '2017-09-01'
