-- uses: feature_table
SELECT seller_id, seller_state, count(order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers,
       100 * avg(is_delayed) AS delayed_rate, avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km
FROM shop_sellers
LEFT JOIN feature_table ON proxy_seller_id = seller_id
GROUP BY ALL
