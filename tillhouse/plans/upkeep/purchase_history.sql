WITH versions AS (
    SELECT *, NULL::BIGINT AS change_id, 'I' AS op FROM user_purchases
    UNION BY NAME
    SELECT * EXCLUDE (changed_at) FROM purchase_changes)
SELECT * EXCLUDE (change_id, op), change_id AS from_change,
       lead(change_id) OVER (PARTITION BY purchaseid ORDER BY change_id NULLS FIRST) AS until_change
FROM versions
QUALIFY op <> 'D'
