WITH dates AS (
    SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
               AS insert_date),
spend AS (
    SELECT insert_date, customerid AS cid, sum(amount) AS amount_spent
    FROM dates JOIN {valid_lines} ON invoicedate < insert_date
    GROUP BY ALL),
seen AS (
    SELECT insert_date, cid, positive_review
    FROM dates JOIN {flagged_reviews} ON updated_at < insert_date
    QUALIFY row_number() OVER (PARTITION BY insert_date, review_id ORDER BY updated_at DESC) = 1)
SELECT cid, amount_spent, sum(positive_review)::BIGINT AS review_score,
       count(positive_review) AS review_count, insert_date
FROM spend JOIN seen USING (insert_date, cid)
GROUP BY cid, amount_spent, insert_date
