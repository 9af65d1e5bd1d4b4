SELECT nullif(invoiceno, '') AS invoiceno, nullif(stockcode, '') AS stockcode,
       nullif(description, '') AS description, quantity,
       date_trunc('second', invoicedate) AS invoicedate, unitprice,
       nullif(customerid, '') AS customerid, nullif(country, '') AS country
FROM user_purchases
