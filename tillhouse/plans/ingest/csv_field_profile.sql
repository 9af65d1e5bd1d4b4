WITH cells AS (
    SELECT names[i] AS field_name, p[i] AS cell, list_contains(unfit, i) AS is_unfit
    FROM (SELECT *, unnest(range(1, 9)) AS i FROM {checked_records})
    WHERE is_data AND header_ok AND f IS NOT NULL),
fields AS (
    SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice',
                   'customerid', 'country']) AS field_name)
SELECT field_name, count(is_unfit) - count(cell) AS missing_values,
       count(*) FILTER (is_unfit) AS unfit_values, count(DISTINCT cell) AS distinct_values,
       CAST(max(length(cell)) AS INTEGER) AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
