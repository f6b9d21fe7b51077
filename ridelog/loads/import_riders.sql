WITH split AS (
    SELECT line_id, line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM import_lines WHERE table_name = 'riders'
),
unquoted AS (
    SELECT line_id,
           [nullif(CASE WHEN q LIKE '"%' THEN replace(q[2:-2], '""', '"') ELSE q END, '')
            FOR q IN quoted] AS f
    FROM split WHERE len(quoted) = 3 AND array_to_string(quoted, ',') = line
),
readable AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS rider_id, f[2] AS name, f[3] AS class_id
    FROM unquoted WHERE f[1] IS NULL OR regexp_full_match(f[1], '\d{1,18}')
),
checked AS (
    SELECT line_id, rider_id, name, class_id,
           CASE WHEN readable.line_id IS NULL THEN 'malformed'
                WHEN rider_id IS NULL OR name IS NULL THEN 'required'
                WHEN length(rtrim(name, ' ')) > 50 OR length(rtrim(class_id, ' ')) > 6 THEN 'too_wide'
                WHEN length(rtrim(name, ' ')) <= 4 THEN 'short_name'
                WHEN class_id IS NOT NULL AND lower(rtrim(class_id, ' ')) NOT IN (
                    SELECT lower(rtrim(class_id, ' ')) FROM classes
                ) THEN 'unknown_class'
                WHEN rider_id IN (SELECT rider_id FROM riders) THEN 'duplicate_key' END AS fault
    FROM split LEFT JOIN readable USING (line_id)
)
SELECT line_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id > min(line_id) OVER (PARTITION BY rider_id, fault) THEN 'duplicate_key'
            ELSE 'loaded' END AS status,
       rider_id, name, class_id
FROM checked
