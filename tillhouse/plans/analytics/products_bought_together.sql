WITH items AS (
    SELECT DISTINCT invoiceno, stockcode
    FROM user_purchases
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0 AND unitprice > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY stockcode) AS holders FROM items),
pairs AS (
    SELECT one.stockcode, other.stockcode AS other_stockcode, count(*) AS baskets,
           count(*) / one.holders AS confidence, other.holders AS other_holders
    FROM counted AS one JOIN counted AS other USING (invoiceno)
    WHERE one.stockcode <> other.stockcode
    GROUP BY one.stockcode, other.stockcode, one.holders, other.holders)
SELECT stockcode,
       (row_number() OVER (PARTITION BY stockcode ORDER BY baskets DESC, other_stockcode))::INTEGER
           AS place,
       other_stockcode, baskets, confidence,
       confidence / (other_holders / (SELECT count(DISTINCT invoiceno) FROM items)) AS lift
FROM pairs
QUALIFY place <= 5
