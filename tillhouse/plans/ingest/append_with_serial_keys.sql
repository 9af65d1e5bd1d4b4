SELECT * FROM user_purchases
UNION ALL
SELECT purchaseid + (SELECT coalesce(max(purchaseid), 0) FROM user_purchases),
       * EXCLUDE (purchaseid)
FROM {load_purchases}
