-- Every delivery of a review, with its words and its flag under the stock rule.
SELECT *, regexp_extract_all(lower(review_text), '[\pL\pN]+') AS words,
       list_contains(words, 'good')::INTEGER AS positive_review
FROM reviews_raw
