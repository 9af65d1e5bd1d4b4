WITH dated AS (
    SELECT *, date_trunc('month', min(invoicedate) OVER (PARTITION BY customerid))::DATE
                  AS cohort_month
    FROM {valid_lines}
    WHERE invoicedate IS NOT NULL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoicedate)::INTEGER AS months_since,
           count(DISTINCT customerid) AS customers, sum(amount) AS revenue
    FROM dated
    GROUP BY 1, 2)
SELECT *, customers / first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
              AS retention
FROM cells
