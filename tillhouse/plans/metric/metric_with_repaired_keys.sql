WITH uses AS (
    SELECT customerid AS spelling, amount, NULL AS flag, false AS is_review FROM {valid_lines}
    UNION ALL SELECT cid, NULL, positive_review, true FROM positive_reviews),
trimmed AS (SELECT *, trim(spelling, ' ') AS id FROM uses)
SELECT if(regexp_full_match(id, '\d+(\.0)?'),
          coalesce(nullif(ltrim(split_part(id, '.', 1), '0'), ''), '0'), id) AS cid,
       sum(amount) AS amount_spent, sum(flag)::BIGINT AS review_score, count(flag) AS review_count,
       count(DISTINCT spelling) AS spellings
FROM trimmed
WHERE id <> ''
GROUP BY 1
HAVING bool_or(is_review) AND NOT bool_and(is_review)
