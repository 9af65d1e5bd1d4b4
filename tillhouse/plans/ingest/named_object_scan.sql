SELECT * EXCLUDE (object_key) FROM {text_records} WHERE object_key = 'user_purchase.csv'
