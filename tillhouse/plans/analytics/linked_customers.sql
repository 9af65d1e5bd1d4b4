WITH RECURSIVE parties AS (
    SELECT DISTINCT nullif(invoiceno, '') AS invoiceno, customerid
    FROM user_purchases
    WHERE customerid <> ''),
links AS (
    SELECT DISTINCT one.customerid AS reached, other.customerid AS neighbour
    FROM parties AS one JOIN parties AS other USING (invoiceno)),
reach AS (
    SELECT customerid, customerid AS reached FROM parties
    UNION
    SELECT customerid, neighbour FROM reach JOIN links USING (reached))
SELECT reach.customerid, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(amount_spent), 0) AS group_spent
FROM reach LEFT JOIN {amount_spent} AS spend ON spend.customerid = reached
GROUP BY reach.customerid
