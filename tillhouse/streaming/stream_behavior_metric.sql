SELECT * EXCLUDE (insert_date) FROM {user_behavior_metric}
