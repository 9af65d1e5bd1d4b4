WITH customers AS (
    SELECT customerid, (DATE '2025-01-01' - max(invoicedate)::DATE)::INTEGER AS recency_days,
           count(DISTINCT invoiceno) AS invoices, sum(amount) AS amount_spent
    FROM {valid_lines}
    WHERE invoicedate IS NOT NULL
    GROUP BY customerid)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount_spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
