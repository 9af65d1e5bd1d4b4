WITH snapshots AS {metric_backfill},
earlier AS (SELECT * EXCLUDE (insert_date) FROM snapshots WHERE insert_date = DATE '2024-12-01'),
later AS (SELECT * EXCLUDE (insert_date) FROM snapshots WHERE insert_date = DATE '2025-01-01')
SELECT coalesce(earlier.cid, later.cid) AS cid,
       CASE WHEN earlier.cid IS NULL THEN 'added' WHEN later.cid IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       earlier.amount_spent AS old_amount, later.amount_spent AS new_amount,
       earlier.review_score AS old_score, later.review_score AS new_score,
       earlier.review_count AS old_count, later.review_count AS new_count
FROM earlier FULL JOIN later ON earlier.cid = later.cid
WHERE old_amount IS DISTINCT FROM new_amount OR old_score IS DISTINCT FROM new_score
   OR old_count IS DISTINCT FROM new_count
