WITH last_changes AS (
    SELECT * FROM purchase_changes
    QUALIFY row_number() OVER (PARTITION BY purchaseid ORDER BY change_id DESC) = 1)
SELECT * FROM user_purchases ANTI JOIN last_changes USING (purchaseid)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at) FROM last_changes WHERE op <> 'D'
