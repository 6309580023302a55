-- uses: top_lanes, lane_risk
WITH cells AS (
    SELECT shipping_lane, rank, distance_band, unnest(['delayed_rate', 'avg_late_days', 'orders']) AS metric,
           unnest([delayed_rate, avg_late_days, lane_risk.orders]) AS value
    FROM top_lanes LEFT JOIN lane_risk USING (shipping_lane)
)
SELECT shipping_lane, metric, rank AS lane_rank,
       max(value) FILTER (distance_band = '0-50') AS band_0_50,
       max(value) FILTER (distance_band = '50-150') AS band_50_150,
       max(value) FILTER (distance_band = '150-300') AS band_150_300,
       max(value) FILTER (distance_band = '300-600') AS band_300_600,
       max(value) FILTER (distance_band = '600-1000') AS band_600_1000,
       max(value) FILTER (distance_band = '1000+') AS band_1000_plus
FROM cells
GROUP BY ALL
