WITH lags AS (
    SELECT CAST(first_arrived_at::DATE - invoicedate::DATE AS INTEGER) AS lag_days,
           count(*) AS record_count, count(DISTINCT object_key) AS file_count
    FROM {exported_lines} LEFT JOIN {first_arrivals} USING (object_key)
    GROUP BY 1)
SELECT *,
       (SELECT sum(record_count) FROM lags AS shorter WHERE shorter.lag_days <= lags.lag_days)
           / (SELECT sum(record_count) FROM lags WHERE lag_days IS NOT NULL) AS cumulative_share
FROM lags
