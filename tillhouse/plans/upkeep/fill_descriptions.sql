WITH usual AS (
    SELECT stockcode, description AS usual
    FROM user_purchases
    WHERE description <> ''
    GROUP BY stockcode, description
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, description) = 1)
SELECT purchaseid, line.stockcode, coalesce(usual.usual, description) AS description,
       usual.usual IS NOT NULL AS was_filled
FROM user_purchases AS line
LEFT JOIN usual ON usual.stockcode = if(description <> '', NULL, line.stockcode)
