SELECT review_id, cid, positive_review,
       coalesce(sum(amount) FILTER (invoicedate <= reviewed_at), 0) AS spent_before,
       coalesce(sum(amount) FILTER (invoicedate > reviewed_at), 0) AS spent_after
FROM {newest_reviews}
LEFT JOIN {valid_lines}
    ON customerid = cid AND invoicedate > reviewed_at - INTERVAL 30 DAY
       AND invoicedate <= reviewed_at + INTERVAL 30 DAY
WHERE cid <> '' AND reviewed_at IS NOT NULL
GROUP BY review_id, cid, positive_review
