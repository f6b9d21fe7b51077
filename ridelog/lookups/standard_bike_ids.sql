WITH ridden AS (SELECT DISTINCT bike_id FROM sessions),
valid AS (
    SELECT bike_id, upper(rtrim(bike_id, ' ')) AS standard_id FROM ridden
    WHERE regexp_full_match(rtrim(bike_id, ' '), '[0-9]{3}[HYShys]-[APap]')
)
SELECT bike_id, standard_id[:3]::INT AS bike_number, standard_id[4] AS brand,
       standard_id[6] AS time_code, standard_id
FROM ridden LEFT JOIN valid USING (bike_id)
