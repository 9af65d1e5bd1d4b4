SELECT purchaseid, quantity, unitprice, customerid
FROM {merge_purchase_changes}
WHERE customerid <> '' AND quantity > 0 AND unitprice > 0
