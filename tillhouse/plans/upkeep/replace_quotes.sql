SELECT purchaseid,
       replace(invoiceno, '"', chr(39)) AS invoiceno,
       replace(stockcode, '"', chr(39)) AS stockcode,
       replace(description, '"', chr(39)) AS description,
       replace(customerid, '"', chr(39)) AS customerid,
       replace(country, '"', chr(39)) AS country
FROM user_purchases
