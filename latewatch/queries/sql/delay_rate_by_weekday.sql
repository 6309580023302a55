-- uses: usable_orders
SELECT dayname(DATE '2024-01-01' + (day_num - 1)) AS day_of_week, day_num,
       count(order_id) AS orders, 100 * avg(is_delayed) AS delayed_rate
FROM (SELECT unnest(range(1, 8))::INT AS day_num)
LEFT JOIN usable_orders ON isodow(order_purchase_timestamp) = day_num
GROUP BY day_num
