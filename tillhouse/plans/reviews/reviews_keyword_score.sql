WITH reviews AS {newest_reviews},
found AS (
    SELECT review_id, count(*) AS hit_count, sum(weight)::BIGINT AS total
    FROM (SELECT review_id, unnest(words) AS keyword FROM reviews)
    JOIN review_keywords USING (keyword)
    GROUP BY review_id)
SELECT review_id, cid,
       if(review_text IS NULL, NULL, coalesce(hit_count, 0)) AS hits,
       if(review_text IS NULL, NULL, coalesce(total, 0)) AS score,
       (score > 0)::INTEGER AS positive_review
FROM reviews LEFT JOIN found USING (review_id)
