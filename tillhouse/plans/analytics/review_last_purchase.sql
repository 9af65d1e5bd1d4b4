SELECT review_id, cid, reviewed_at, purchaseid, invoiceno, invoicedate
FROM {newest_reviews} LEFT JOIN {valid_lines} ON customerid = cid AND invoicedate <= reviewed_at
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY invoicedate DESC, purchaseid DESC) = 1
