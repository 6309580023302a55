-- uses: usable_orders
SELECT order_id, order_purchase_timestamp,
       row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS "position",
       CASE WHEN "position" <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM usable_orders
