WITH calendar AS (
    SELECT unnest(generate_series(
        min(arrived_at)::DATE, max(arrived_at)::DATE, INTERVAL 1 DAY))::DATE AS watch_date
    FROM object_arrivals),
days AS (
    SELECT first_arrived_at::DATE AS watch_date, count(*) AS objects,
           first(object_key ORDER BY first_arrived_at, object_key) AS first_key,
           min(first_arrived_at) AS arrived_at
    FROM {first_arrivals}
    WHERE starts_with(object_key, 'file-to-watch-')
    GROUP BY 1)
SELECT watch_date, coalesce(objects, 0) AS objects, first_key,
       [moment FOR moment IN generate_series(
           watch_date::TIMESTAMP, watch_date + INTERVAL 18 HOUR, INTERVAL 120 SECOND)
        IF moment >= arrived_at][1] AS detected_at
FROM calendar LEFT JOIN days USING (watch_date)
