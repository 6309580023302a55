-- uses: lane_orders, top_lanes
SELECT order_id, shipping_lane, rank AS lane_rank, distance_band, late_days_vs_estimate, is_delayed
FROM lane_orders
JOIN top_lanes USING (shipping_lane)
