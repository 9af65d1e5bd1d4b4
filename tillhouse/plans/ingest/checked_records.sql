-- Every record with its typed values and the reason, if any, for which it does not conform.
WITH present AS (
    SELECT *,
           coalesce(bool_or(record_no = 0 AND f = ['InvoiceNo', 'StockCode', 'Description',
               'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'])
               OVER (PARTITION BY object_key), false) AS header_ok,
           [if(field IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
               'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
               NULL, field) FOR field IN f] AS p
    FROM {split_records}),
texts AS (SELECT *, [if(field = '[\"]', chr(39), field) FOR field IN p] AS t FROM present),
typed AS (
    SELECT *,
           if(length(rtrim(t[1], ' ')) <= 10, substr(t[1], 1, 10), NULL) AS invoiceno,
           if(length(rtrim(t[2], ' ')) <= 20, substr(t[2], 1, 20), NULL) AS stockcode,
           if(length(rtrim(t[3], ' ')) <= 70, substr(t[3], 1, 70), NULL) AS description,
           if(regexp_full_match(p[4], ' *[+-]?\d+ *'), TRY_CAST(p[4] AS INTEGER), NULL) AS quantity,
           if(regexp_full_match(p[5], ' *(\d\d?/\d\d?/\d{4} \d\d?(:[0-5]\d){1,2}'
                  || '|\d{4}-\d\d-\d\d[ T]\d\d(:[0-5]\d){2}) *') AND p[5] NOT LIKE '%0000%',
              try_strptime(replace(trim(p[5]), 'T', ' '),
                  ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']),
              NULL) AS invoicedate,
           if(regexp_full_match(p[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              TRY_CAST(trim(p[6]) AS DECIMAL(18, 6)), NULL) AS unitprice,
           if(length(rtrim(t[7], ' ')) <= 10, substr(t[7], 1, 10), NULL) AS customerid,
           if(length(rtrim(t[8], ' ')) <= 30, substr(t[8], 1, 30), NULL) AS country
    FROM texts),
checked AS (
    SELECT *,
           ['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice',
            'customerid', 'country'] AS names,
           [i FOR i IN range(1, 9) IF p[i] IS NOT NULL AND [invoiceno IS NULL, stockcode IS NULL,
               description IS NULL, quantity IS NULL, invoicedate IS NULL, unitprice IS NULL,
               customerid IS NULL, country IS NULL][i]] AS unfit
    FROM typed)
SELECT *,
       record_no <> 0 AND text <> '' AS is_data,
       CASE WHEN NOT header_ok THEN 'header' WHEN f IS NULL THEN 'shape' ELSE names[unfit[1]] END
           AS reason
FROM checked
