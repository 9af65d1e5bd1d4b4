SELECT *
FROM {text_records}
WHERE object_key = (
    SELECT min(object_key) FROM purchase_csv WHERE object_key LIKE 'file-to-watch-%.csv')
