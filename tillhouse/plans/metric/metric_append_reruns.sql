SELECT * EXCLUDE (insert_date),
       unnest([DATE '2025-01-01', DATE '2025-01-02']) AS insert_date,
       unnest([1, 2]::BIGINT[]) AS copies
FROM {user_behavior_metric}
