SELECT CASE WHEN customerid IS NULL THEN 'missing' WHEN customerid = '' THEN 'empty'
            ELSE 'present' END AS customer_state,
       coalesce(['negative', 'zero', 'positive'][sign(quantity) + 2], 'missing') AS quantity_state,
       coalesce(['negative', 'zero', 'positive'][sign(unitprice) + 2], 'missing') AS price_state,
       coalesce(customerid <> '' AND quantity > 0 AND unitprice > 0, false) AS is_valid,
       count(*) AS line_count,
       sum(quantity * CAST(unitprice AS DECIMAL(28, 6))) AS amount
FROM user_purchases
GROUP BY ALL
