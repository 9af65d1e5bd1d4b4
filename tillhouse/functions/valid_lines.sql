-- Sales to known customers, each with its amount.
SELECT *, quantity * CAST(unitprice AS DECIMAL(28, 6)) AS amount
FROM user_purchases
WHERE customerid <> '' AND quantity > 0 AND unitprice > 0
