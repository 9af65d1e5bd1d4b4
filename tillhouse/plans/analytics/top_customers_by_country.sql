WITH spend AS (
    SELECT country, customerid, sum(amount) AS amount_spent FROM {valid_lines} GROUP BY ALL)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY amount_spent DESC, customerid))::INTEGER
           AS place,
       customerid, amount_spent, review_score, coalesce(review_count, 0) AS review_count
FROM spend LEFT JOIN {external_review_totals} ON cid = customerid
QUALIFY place <= 10
