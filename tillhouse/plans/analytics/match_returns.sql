SELECT returned.purchaseid AS return_id, sale.purchaseid AS matched_id,
       (returned.invoicedate::DATE - sale.invoicedate::DATE)::INTEGER AS days_between,
       abs(returned.quantity::BIGINT) > sale.quantity AS exceeds_purchase
FROM user_purchases AS returned
LEFT JOIN {valid_lines} AS sale
    ON sale.customerid = returned.customerid AND sale.stockcode = returned.stockcode
       AND sale.invoicedate <= returned.invoicedate
WHERE returned.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY returned.purchaseid ORDER BY sale.invoicedate DESC, sale.purchaseid DESC) = 1
