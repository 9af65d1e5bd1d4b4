SELECT * FROM {user_behavior_metric}
UNION ALL
SELECT cid, sum(amount), review_score, review_count, DATE '2024-12-01'
FROM {external_review_totals} JOIN {valid_lines} ON cid = customerid
WHERE invoicedate < DATE '2024-12-01'
GROUP BY cid, review_score, review_count
