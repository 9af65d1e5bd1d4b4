WITH sides AS (
    SELECT *, true AS is_stored FROM user_purchases
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {exported_lines}),
shared AS (SELECT invoiceno FROM sides GROUP BY invoiceno HAVING count(DISTINCT is_stored) = 2)
SELECT invoiceno, stockcode, quantity, unitprice, coalesce(customerid, '') AS customerid,
       count(*) FILTER (is_stored) AS stored_lines,
       count(*) FILTER (NOT is_stored) AS exported_lines
FROM sides JOIN shared USING (invoiceno)
GROUP BY 1, 2, 3, 4, 5
HAVING stored_lines <> exported_lines
