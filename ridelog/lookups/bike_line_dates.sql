WITH split AS (
    SELECT line_id, string_split(line, ',') AS f FROM import_lines WHERE table_name = 'bikes'
),
typed AS (
    SELECT line_id, f, rtrim(nullif(f[1], ''), ' ') AS bike_id,
           CASE WHEN len(f) = 1 THEN DATE '2021-09-01'
                WHEN f[2] NOT LIKE '0000%' AND regexp_full_match(f[2], '\d{4}-\d\d?-\d\d?')
                    THEN try_cast(f[2] AS DATE) END AS stable_date,
           f IS NULL OR len(f) > 2 OR (len(f) = 2 AND f[2] <> '' AND stable_date IS NULL) AS malformed
    FROM split
)
SELECT line_id, bike_id, stable_date FROM typed WHERE NOT malformed
