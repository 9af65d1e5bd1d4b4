SELECT purchaseid, stockcode, unitprice,
       quantile_disc(unitprice, 0.5) OVER (PARTITION BY stockcode) AS median_price
FROM user_purchases
WHERE stockcode IS NOT NULL AND unitprice > 0
QUALIFY unitprice > 10 * median_price::DECIMAL(28, 6)
     OR 10 * unitprice::DECIMAL(28, 6) < median_price
