WITH files AS (
    SELECT object_key, string_agg(hex(record_bytes), ',' ORDER BY record_no) AS content
    FROM purchase_csv
    GROUP BY object_key)
SELECT object_key, min(object_key) OVER same AS original_key, count(*) OVER same AS copies
FROM files
WINDOW same AS (PARTITION BY content)
