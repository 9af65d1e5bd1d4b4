WITH steps AS (
    SELECT *, invoicedate - lag(invoicedate) OVER (PARTITION BY customerid ORDER BY invoicedate)
                  > INTERVAL 30 MINUTE AS opens
    FROM {valid_lines}
    WHERE invoicedate IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerid ORDER BY invoicedate) AS visit
    FROM steps)
SELECT customerid, min(invoicedate) AS started_at, max(invoicedate) AS ended_at,
       count(*) AS line_count, sum(amount) AS amount
FROM numbered
GROUP BY customerid, visit
