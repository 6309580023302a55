-- uses: usable_orders
SELECT date_part('month', order_purchase_timestamp)::INT AS month_num,
       strftime(order_purchase_timestamp, '%b') AS month,
       count(*) AS orders, 100 * avg(is_delayed) AS delayed_rate
FROM usable_orders
GROUP BY ALL
