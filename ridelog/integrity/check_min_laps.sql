SELECT * FROM sessions WHERE laps < 10
