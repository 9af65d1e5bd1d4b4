WITH numbered AS (
    SELECT *, TRY_CAST(regexp_extract(p[7], '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS number
    FROM {checked_records})
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice,
       number AS customerid, country
FROM numbered
WHERE is_data AND header_ok AND (unfit = [] OR unfit = [7]) AND number IS NOT NULL
