WITH judged AS (
    SELECT liked, list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS terms
    FROM {newest_reviews} JOIN review_labels USING (review_id)
    WHERE review_text IS NOT NULL AND liked IS NOT NULL AND NOT holdout),
cells AS (
    SELECT term, count(*) FILTER (liked) AS liked_reviews, count(*) FILTER (NOT liked) AS disliked_reviews,
           liked_reviews::DOUBLE + 0.5 AS a, disliked_reviews::DOUBLE + 0.5 AS b
    FROM (SELECT liked, unnest(terms) AS term FROM judged)
    GROUP BY term),
totals AS (SELECT count(*) FILTER (liked) + 1 AS likes, count(*) FILTER (NOT liked) + 1 AS dislikes FROM judged)
SELECT term, liked_reviews, disliked_reviews,
       ln(a * (dislikes - b) / (b * (likes - a))) AS log_odds,
       log_odds / sqrt(1 / a + 1 / b + 1 / (likes - a) + 1 / (dislikes - b)) AS z_score,
       weight AS listed_weight
FROM totals, cells LEFT JOIN review_keywords ON keyword = term
