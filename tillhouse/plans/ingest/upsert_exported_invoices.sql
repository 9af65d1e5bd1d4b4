WITH exported AS (SELECT * FROM {exported_lines} WHERE invoiceno IS NOT NULL),
notices AS (SELECT object_key, max(arrived_at) AS arrived_at FROM object_arrivals GROUP BY ALL)
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
       object_key
FROM exported LEFT JOIN notices USING (object_key)
QUALIFY rank() OVER (
    PARTITION BY invoiceno ORDER BY arrived_at DESC NULLS LAST, object_key DESC) = 1
UNION ALL
SELECT * EXCLUDE (purchaseid), NULL FROM user_purchases ANTI JOIN exported USING (invoiceno)
