SELECT invoicedate::DATE AS purchase_date, country, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM {valid_lines}
WHERE invoicedate IS NOT NULL
GROUP BY 1, 2
