WITH days AS (
    SELECT customerid, invoicedate::DATE AS purchase_date, sum(amount) AS day_spent
    FROM {valid_lines}
    WHERE invoicedate IS NOT NULL
    GROUP BY 1, 2)
SELECT *,
       sum(day_spent) OVER (history RANGE INTERVAL 29 DAY PRECEDING) AS spent_30d,
       sum(day_spent) OVER history AS spent_to_date
FROM days
WINDOW history AS (PARTITION BY customerid ORDER BY purchase_date)
