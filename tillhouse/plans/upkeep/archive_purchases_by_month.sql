SELECT date_trunc('month', invoicedate)::DATE AS month_start, count(*) AS line_count,
       min(purchaseid) AS min_purchaseid, max(purchaseid) AS max_purchaseid,
       sum(quantity * CAST(unitprice AS DECIMAL(28, 6))) AS net_amount
FROM user_purchases
GROUP BY 1
