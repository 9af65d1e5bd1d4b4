WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY amount_spent DESC, cid) - 1) // count(*) OVER () + 1
                  AS tenth
    FROM {user_behavior_metric})
SELECT tenth::INTEGER AS decile, count(*) AS customers, min(amount_spent) AS min_spent,
       max(amount_spent) AS max_spent, sum(amount_spent) AS total_spent,
       sum(review_score)::BIGINT AS review_score, sum(review_count)::BIGINT AS review_count,
       sum(review_score) / nullif(sum(review_count), 0) AS positive_share
FROM ranked
GROUP BY tenth
