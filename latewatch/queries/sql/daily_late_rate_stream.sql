-- uses: merged_outcomes
SELECT order_delivered_customer_date::DATE AS delivery_date, customer_state, count(*) AS orders,
       sum(is_delayed)::BIGINT AS late_orders, 100 * avg(is_delayed) AS delayed_rate
FROM merged_outcomes
WHERE last_update_id IS NOT NULL
GROUP BY ALL
