-- uses: lane_orders
WITH daily AS (
    SELECT shipping_lane, order_delivered_customer_date::DATE AS delivery_date, count(*) AS n, sum(is_delayed) AS late
    FROM lane_orders
    GROUP BY ALL
)
SELECT d.shipping_lane, d.delivery_date, d.n AS orders, sum(e.n)::BIGINT AS orders_28d, sum(e.late)::BIGINT AS late_28d,
       100 * sum(e.late) / sum(e.n) AS delayed_rate_28d
FROM daily d
JOIN daily e ON e.shipping_lane = d.shipping_lane AND e.delivery_date BETWEEN d.delivery_date - 27 AND d.delivery_date
GROUP BY ALL
