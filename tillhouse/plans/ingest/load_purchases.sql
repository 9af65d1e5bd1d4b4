SELECT row_number() OVER (ORDER BY object_key, record_no) AS purchaseid,
       * EXCLUDE (object_key, record_no)
FROM {exported_lines}
