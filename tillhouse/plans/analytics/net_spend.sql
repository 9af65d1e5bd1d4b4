SELECT customerid,
       sum(greatest(quantity, 0) * unitprice::DECIMAL(28, 6)) AS amount_spent,
       -sum(least(quantity, 0) * unitprice::DECIMAL(28, 6)) AS amount_returned,
       amount_spent - amount_returned AS net_amount,
       amount_returned::DOUBLE / nullif(amount_spent, 0)::DOUBLE AS return_rate
FROM user_purchases
WHERE customerid <> '' AND unitprice > 0 AND quantity <> 0
GROUP BY customerid
