-- uses: lane_orders
SELECT shipping_lane, row_number() OVER (ORDER BY count(*) DESC, shipping_lane)::INT AS rank, count(*) AS orders
FROM lane_orders
GROUP BY shipping_lane
QUALIFY rank <= 12
