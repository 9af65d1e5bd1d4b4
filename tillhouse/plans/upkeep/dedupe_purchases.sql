SELECT min(purchaseid) AS purchaseid, * EXCLUDE (purchaseid), count(*) AS copies
FROM user_purchases
GROUP BY ALL
