WITH uses AS (
    SELECT customerid AS cid, 'line' AS kind FROM user_purchases
    UNION ALL SELECT customerid, 'valid' FROM {valid_lines}
    UNION ALL SELECT cid, 'review' FROM positive_reviews)
SELECT cid, count(*) FILTER (kind = 'line') AS purchase_lines,
       count(*) FILTER (kind = 'valid') AS valid_lines,
       count(*) FILTER (kind = 'review') AS review_rows,
       CASE WHEN valid_lines > 0 AND review_rows > 0 THEN 'matched'
            WHEN valid_lines > 0 THEN 'no_review'
            WHEN review_rows > 0 THEN 'no_valid_purchase' ELSE 'neither' END AS status
FROM uses
WHERE cid IS NOT NULL
GROUP BY cid
