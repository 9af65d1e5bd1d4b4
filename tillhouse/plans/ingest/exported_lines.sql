-- The conforming records, as a load stores them.
SELECT object_key, record_no, invoiceno, stockcode, coalesce(description, '') AS description,
       quantity, invoicedate, unitprice, coalesce(customerid, '') AS customerid, country
FROM {checked_records}
WHERE is_data AND reason IS NULL
