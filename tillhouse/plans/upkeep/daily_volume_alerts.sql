WITH counts AS (
    SELECT country, invoicedate::DATE AS day, count(*) AS lines
    FROM user_purchases WHERE invoicedate IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_date FROM counts),
judged AS (
    SELECT known.country, purchase_date, coalesce(lines, 0) AS line_count,
           median(coalesce(lines, 0)) OVER weeks AS usual_lines
    FROM (SELECT DISTINCT country FROM counts) AS known CROSS JOIN calendar
    LEFT JOIN counts ON counts.country IS NOT DISTINCT FROM known.country AND day = purchase_date
    WINDOW weeks AS (
        PARTITION BY known.country, dayofweek(purchase_date) ORDER BY purchase_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER weeks = 8)
SELECT *, if(line_count < usual_lines, 'low', 'high') AS alert
FROM judged
WHERE abs(line_count - usual_lines) >= 20
  AND (2 * line_count <= usual_lines OR line_count >= 2 * usual_lines)
