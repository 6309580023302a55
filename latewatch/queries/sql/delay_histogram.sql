-- uses: usable_orders
WITH extent AS (
    SELECT CASE WHEN min(transit_micros) = max(transit_micros) THEN 43200000000 ELSE 0 END AS padding,
           min(transit_micros) - padding AS low,
           max(transit_micros) + padding - low AS span
    FROM usable_orders
), bins AS (SELECT unnest(range(1, 51))::INT AS bin, low, span FROM extent WHERE low IS NOT NULL)
SELECT bin, (low + (bin - 1) * span / 50) / 86400e6 AS lo, (low + bin * span / 50) / 86400e6 AS hi,
       count(order_id) AS orders
FROM bins
LEFT JOIN usable_orders
  ON 50 * (transit_micros - low) >= (bin - 1) * span AND (50 * (transit_micros - low) < bin * span OR bin = 50)
GROUP BY ALL
