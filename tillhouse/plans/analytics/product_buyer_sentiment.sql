WITH bought AS (
    SELECT stockcode, customerid, sum(amount) AS spent
    FROM {valid_lines}
    WHERE stockcode IS NOT NULL
    GROUP BY ALL)
SELECT stockcode, sum(spent) AS revenue, count(*) AS buyers, count(share) AS reviewing_buyers,
       avg(share) AS mean_share
FROM bought LEFT JOIN {positive_shares} USING (customerid)
GROUP BY stockcode
