WITH records AS (
    SELECT *, is_data AND reason IS NULL AND customerid IS NOT NULL AND quantity > 0
                  AND unitprice > 0 AS is_valid
    FROM {checked_records})
SELECT object_key, first_arrived_at,
       count(*) FILTER (record_no <> 0 AND NOT is_data) AS blank_records,
       count(*) FILTER (is_data AND reason IS NOT NULL) AS rejected_records,
       count(*) FILTER (is_data AND reason IS NULL) AS loaded_records,
       count(*) FILTER (is_valid) AS valid_records,
       coalesce(sum(quantity * CAST(unitprice AS DECIMAL(28, 6))) FILTER (is_valid), 0)
           AS valid_amount
FROM records LEFT JOIN {first_arrivals} USING (object_key)
GROUP BY object_key, first_arrived_at
