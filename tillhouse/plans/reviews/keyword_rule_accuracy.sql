WITH kept AS (
    SELECT words, liked FROM {newest_reviews} JOIN review_labels USING (review_id)
    WHERE review_text IS NOT NULL AND liked IS NOT NULL),
guesses AS (
    SELECT keyword, liked, list_contains(words, keyword) = (weight >= 0) AS predicted
    FROM review_keywords LEFT JOIN kept ON true)
SELECT keyword,
       count(*) FILTER (predicted AND liked) AS true_positives,
       count(*) FILTER (predicted AND NOT liked) AS false_positives,
       count(*) FILTER (NOT predicted AND liked) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT liked) AS true_negatives,
       avg((predicted = liked)::INTEGER) AS accuracy
FROM guesses
GROUP BY keyword
