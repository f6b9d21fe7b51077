SELECT 'CHK_Sessions_SessionDate' AS rule_name, * FROM sessions WHERE session_date <= TIMESTAMP '2017-09-01'
UNION ALL SELECT 'CHK_Sessions_Laps', * FROM sessions WHERE laps < 10
