-- The well-shaped data records as text columns.
SELECT object_key, record_no,
       nullif(f[1], '') AS invoiceno, nullif(f[2], '') AS stockcode,
       nullif(f[3], '') AS description, nullif(f[4], '') AS quantity,
       nullif(f[5], '') AS invoicedate, nullif(f[6], '') AS unitprice,
       nullif(f[7], '') AS customerid, nullif(f[8], '') AS country
FROM {split_records}
WHERE record_no <> 0 AND f IS NOT NULL
