-- Every record with `f`, its eight unquoted fields, which is null unless it is well-shaped.
WITH unmarked AS (
    SELECT object_key, record_no,
           if(record_no = 0, regexp_replace(text, '^\x{FEFF}', ''), text) AS text
    FROM {decoded_records})
SELECT *,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') THEN [
           if(part LIKE '"%', replace(substr(part, 2, length(part) - 2), '""', '"'), part)
           FOR part IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
       END AS f
FROM unmarked
