WITH inactive AS (
    SELECT cid
    FROM (SELECT cid, updated_at FROM reviews_raw UNION ALL SELECT customerid, invoicedate FROM user_purchases)
    WHERE cid <> '' GROUP BY cid HAVING max(updated_at) < TIMESTAMP '2024-01-01'),
erased AS (SELECT review_id FROM reviews_raw SEMI JOIN inactive USING (cid))
SELECT table_name, cid, count(*) AS row_count
FROM (
    SELECT 'user_purchases' AS table_name, if(inactive.cid IS NULL, customerid, '') AS cid
    FROM user_purchases LEFT JOIN inactive ON inactive.cid = customerid
    UNION ALL SELECT 'positive_reviews', cid FROM positive_reviews ANTI JOIN inactive USING (cid)
    UNION ALL SELECT 'reviews_raw', cid FROM reviews_raw ANTI JOIN erased USING (review_id)
    UNION ALL SELECT 'review_labels', NULL FROM review_labels ANTI JOIN erased USING (review_id))
GROUP BY ALL
