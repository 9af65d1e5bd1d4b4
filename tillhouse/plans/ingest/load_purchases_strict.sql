WITH files AS (
    SELECT object_key, count(*) FILTER (is_data) AS data_records,
           if(bool_and(header_ok), min(record_no) FILTER (is_data AND reason IS NOT NULL), 0)
               AS first_bad_record
    FROM {checked_records}
    GROUP BY object_key)
SELECT object_key, first_bad_record IS NULL AS loaded,
       if(first_bad_record IS NULL, data_records, 0) AS rows_stored, first_bad_record
FROM files
