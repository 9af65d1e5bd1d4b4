SELECT cid AS customerid, review_score / review_count AS share
FROM {external_review_totals}
WHERE review_count > 0
