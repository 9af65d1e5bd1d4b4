WITH ranked AS (
    SELECT amount_spent, share,
           rank() OVER (ORDER BY amount_spent) + (count(*) OVER (PARTITION BY amount_spent) - 1) / 2
               AS spend_rank,
           rank() OVER (ORDER BY share) + (count(*) OVER (PARTITION BY share) - 1) / 2 AS share_rank
    FROM {amount_spent} JOIN {positive_shares} USING (customerid))
SELECT count(*) AS customers,
       nullif(corr(amount_spent, share), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(spend_rank, share_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked
