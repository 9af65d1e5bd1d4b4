SELECT cid, sum(positive_review)::BIGINT AS review_score, count(positive_review) AS review_count
FROM positive_reviews
WHERE cid IS NOT NULL
GROUP BY cid
