WITH stock(class_id) AS (VALUES ('moto_3'), ('moto_2'), ('motogp')),
present AS (SELECT 1 FROM classes WHERE lower(rtrim(class_id, ' ')) IN (FROM stock)),
afterwards AS (
    SELECT class_id FROM classes
    UNION ALL SELECT class_id FROM stock WHERE NOT EXISTS (FROM present)
),
calls AS (SELECT unnest([1, 2]) AS call_no, class_id FROM afterwards)
SELECT call_no, class_id,
       CASE WHEN call_no = 1 AND NOT EXISTS (FROM present) THEN 0 ELSE -100 END AS return_code,
       CASE WHEN call_no = 1 AND NOT EXISTS (FROM present) THEN 'SPPopulateClass:OK'
            ELSE 'SPPopulateClass:Error - Constraint [PK_Class_ClassID] violated' END AS message
FROM calls
