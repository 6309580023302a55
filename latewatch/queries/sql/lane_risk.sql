-- uses: top_lane_orders
SELECT shipping_lane, distance_band, lane_rank, 100 * sum(is_delayed) / count(*) AS delayed_rate,
       avg(late_days_vs_estimate) AS avg_late_days, count(*) AS orders
FROM top_lane_orders
WHERE distance_band IS NOT NULL
GROUP BY ALL
