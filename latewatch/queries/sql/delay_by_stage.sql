-- uses: usable_orders
WITH spans AS (
    SELECT customer_state, is_delayed, unnest(['approval', 'handling', 'carriage']) AS stage,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date]) AS began,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]) AS ended
    FROM usable_orders
)
SELECT customer_state, stage, count(*) AS orders, sum(is_delayed)::BIGINT AS late_orders,
       avg(epoch(ended - began) / 86400) FILTER (is_delayed = 0) AS on_time_days,
       avg(epoch(ended - began) / 86400) FILTER (is_delayed = 1) AS late_days,
       late_days - on_time_days AS days_lost
FROM spans
WHERE ended >= began
GROUP BY customer_state, stage
