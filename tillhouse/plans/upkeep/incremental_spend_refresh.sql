WITH afterwards AS (
    SELECT customerid, sum(quantity * CAST(unitprice AS DECIMAL(28, 6))) AS amount_after
    FROM {stream_valid_purchases}
    GROUP BY customerid)
SELECT customerid, amount_spent AS amount_before, amount_after
FROM {amount_spent} FULL JOIN afterwards USING (customerid)
WHERE amount_spent IS DISTINCT FROM amount_after
