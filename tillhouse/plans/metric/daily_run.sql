WITH spend AS (
    SELECT customerid AS cid, sum(quantity * CAST(unitprice AS DECIMAL(28, 6))) AS amount_spent
    FROM {exported_lines}
    WHERE customerid <> '' AND quantity > 0 AND unitprice > 0
    GROUP BY customerid)
SELECT cid, amount_spent, sum(positive_review)::BIGINT AS review_score,
       count(positive_review) AS review_count, DATE '2025-01-01' AS insert_date
FROM spend JOIN {reviews_transform} USING (cid)
GROUP BY cid, amount_spent
