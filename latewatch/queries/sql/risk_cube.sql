-- uses: feature_table
SELECT coalesce(m, 'ALL') AS month, coalesce(d, 'ALL') AS day_of_week, coalesce(b, 'ALL') AS distance_band,
       count(*) AS orders, sum(is_delayed)::BIGINT AS late_orders, 100 * avg(is_delayed) AS delayed_rate,
       avg(delay_days) AS avg_days, median(delay_days) AS median_days
FROM (
    SELECT month AS m, day_of_week AS d, coalesce(distance_band, 'unknown') AS b, is_delayed, delay_days
    FROM feature_table
)
GROUP BY CUBE (m, d, b)
HAVING count(*) > 0
