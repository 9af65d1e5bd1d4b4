SELECT object_key, record_no,
       CAST(octet_length(record_bytes) - strlen(text) AS INTEGER) AS dropped_bytes,
       text AS clean_text
FROM {decoded_records}
WHERE dropped_bytes > 0
