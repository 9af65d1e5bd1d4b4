SELECT CASE grouping(country, month_start) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
            ELSE 'total' END AS grain,
       country, month_start, coalesce(sum(amount), 0) AS revenue, count(*) AS line_count,
       count(DISTINCT invoiceno) AS invoices, count(DISTINCT customerid) AS customers
FROM (SELECT *, date_trunc('month', invoicedate)::DATE AS month_start FROM {valid_lines})
GROUP BY ROLLUP (country, month_start)
