SELECT object_key, record_no, reason, if(header_ok, f[unfit[1]], NULL) AS field_text
FROM {checked_records}
WHERE is_data AND reason IS NOT NULL
