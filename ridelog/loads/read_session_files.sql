WITH split AS (
    SELECT line_id, string_split(line, ',') AS f FROM import_lines WHERE table_name = 'sessions'
),
typed AS (
    SELECT line_id, f,
           CASE WHEN f[1] NOT LIKE '0000%' AND regexp_full_match(
               f[1], '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
           ) THEN try_cast(f[1] AS TIMESTAMP) END AS session_date,
           CASE WHEN regexp_full_match(f[2], '-?\d+') THEN try_cast(f[2] AS BIGINT) END AS rider_id,
           nullif(f[3], '') AS bike_id,
           CASE WHEN regexp_full_match(f[4], '-?\d+') THEN try_cast(f[4] AS INT) END AS laps
    FROM split
),
readable AS (
    SELECT * FROM typed
    WHERE len(f) = 4 AND (f[1] = '' OR session_date IS NOT NULL)
      AND (f[2] = '' OR rider_id IS NOT NULL) AND (f[4] = '' OR laps IS NOT NULL)
)
SELECT line_id, session_date, rider_id, bike_id, laps, readable.f IS NULL AS malformed
FROM split LEFT JOIN readable USING (line_id)
