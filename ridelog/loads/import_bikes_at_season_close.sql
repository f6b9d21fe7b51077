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
),
checked AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN bike_id IS NULL OR stable_date IS NULL THEN 'required'
                WHEN NOT regexp_full_match(bike_id, '[0-9]{3}[HYShys]-[APap]') THEN 'bad_id'
                WHEN lower(bike_id) IN (SELECT lower(rtrim(bike_id, ' ')) FROM bikes)
                    THEN 'duplicate_key' END AS fault
    FROM typed
),
judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN line_id > min(line_id) OVER (PARTITION BY lower(bike_id), fault) THEN 'duplicate_key'
                ELSE 'loaded' END AS status
    FROM checked
)
SELECT line_id, status,
       CASE WHEN status = 'loaded' THEN bike_id END AS bike_id,
       CASE WHEN status = 'loaded' THEN stable_date END AS stable_date
FROM judged
